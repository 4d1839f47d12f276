SELECT u.year, u.month, u.day, count(*) AS rows,
       count(*) FILTER (WHERE u.number = 'number') AS stray_headers,
       count(*) FILTER (WHERE u.number <> 'number' AND t.event_time IS NULL) AS bad_time,
       count(*) FILTER (WHERE u.number <> 'number' AND u.usage IS NULL) AS null_usage,
       count(*) FILTER (WHERE u.number <> 'number' AND u.signature IS NULL) AS null_signature,
       count(*) FILTER (WHERE u.number <> 'number'
                        AND floor(epoch(u.arrival_time)) - epoch(t.event_time) < 0) AS early,
       count(*) FILTER (WHERE u.number <> 'number'
                        AND floor(epoch(u.arrival_time)) - epoch(t.event_time) > 100) AS late
FROM lake u,
     LATERAL (SELECT CASE WHEN regexp_full_match(u.timestamp_text, '\d{2}/\d{2}/\d{4}-\d{2}:\d{2}:\d{2}')
                          THEN timezone('UTC', timezone('Europe/Rome', try_strptime(u.timestamp_text, '%d/%m/%Y-%H:%M:%S')))
                     END AS event_time) t
GROUP BY ALL
