SELECT timezone('UTC', to_timestamp(ws)) AS window_start,
       timezone('UTC', to_timestamp(ws + 30)) AS window_end,
       number, signature, sum(usage * deliveries) AS total_usage, sum(usage) AS single_usage
FROM (SELECT md5(fields[1]) AS number, fields[2] AS signature,
             CASE WHEN fields[3] = '' THEN NULL ELSE CAST(fields[3] AS DOUBLE) END AS usage,
             CAST(epoch(event_time) AS BIGINT) // 30 * 30 AS ws, count(*) AS deliveries
      FROM bus_checked WHERE reason IS NULL
      GROUP BY message_id, body, fields, event_time)
WHERE number IN (SELECT number_hash FROM granted)
GROUP BY ws, number, signature
HAVING sum(usage * deliveries) > 8000 AND sum(usage) <= 8000
