, filed AS (
  SELECT *, CAST(hour(timezone('Europe/Rome', timezone('UTC', event_time))) AS INTEGER) AS hour,
         floor(epoch(arrival_time)) - epoch(event_time) AS delay,
         number IN (SELECT number_hash FROM granted) AS consents
  FROM bus_rows),
stored AS (
  SELECT year, month, hour, number, signature, avg(usage) AS usage
  FROM (SELECT year, month, day, hour, number, signature, sum(usage) AS usage FROM filed GROUP BY ALL)
  GROUP BY year, month, hour, number, signature)
SELECT 'alert' AS kind, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month, CAST(NULL AS INTEGER) AS hour,
       timezone('UTC', to_timestamp(ws)) AS window_start, timezone('UTC', to_timestamp(ws + 900)) AS window_end,
       number, signature, sum(usage) AS usage,
       CAST(NULL AS TIMESTAMP) AS event_time, CAST(NULL AS TIMESTAMP) AS arrival_time
FROM (SELECT *, CAST(epoch(event_time) AS BIGINT) // 900 * 900 AS ws FROM filed WHERE consents AND delay <= 100)
GROUP BY ws, number, signature
HAVING sum(usage) > 8000
UNION ALL
SELECT 'late', NULL, NULL, NULL, NULL, NULL, number, signature, usage, event_time, arrival_time
FROM filed WHERE consents AND delay > 100
UNION ALL
SELECT 'profile', year, month, hour, NULL, NULL, number, signature, usage, NULL, NULL FROM stored
UNION ALL
SELECT 'load', year, month, hour, NULL, NULL, NULL, signature, sum(usage), NULL, NULL
FROM stored GROUP BY year, month, hour, signature
