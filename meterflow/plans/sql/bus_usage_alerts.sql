SELECT timezone('UTC', to_timestamp(ws)) AS window_start,
       timezone('UTC', to_timestamp(ws + 30)) AS window_end,
       number, signature, sum(usage) AS total_usage
FROM (SELECT *, CAST(epoch(event_time) AS BIGINT) // 30 * 30 AS ws
      FROM bus_rows WHERE number IN (SELECT number_hash FROM granted))
GROUP BY ws, number, signature
HAVING sum(usage) > 8000
