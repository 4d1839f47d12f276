SELECT timezone('UTC', to_timestamp(ws)) AS window_start,
       timezone('UTC', to_timestamp(ws + 60)) AS window_end,
       number, count(*) AS late_count
FROM (SELECT *, CAST(epoch(event_time) AS BIGINT) // 60 * 60 AS ws
      FROM bus_rows
      WHERE number IN (SELECT number_hash FROM granted)
        AND floor(epoch(arrival_time)) - epoch(event_time) > 100)
GROUP BY ws, number
