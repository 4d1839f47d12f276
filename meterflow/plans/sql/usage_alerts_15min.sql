SELECT timezone('UTC', to_timestamp(ws)) AS window_start,
       timezone('UTC', to_timestamp(ws + 900)) AS window_end,
       number, signature, sum(usage) AS total_usage
FROM (SELECT *, CAST(epoch(event_time) AS BIGINT) // 900 * 900 AS ws
      FROM consenting WHERE event_time IS NOT NULL)
GROUP BY ws, number, signature
HAVING sum(usage) > 8000
