SELECT timezone('UTC', to_timestamp(ws)) AS window_start,
       timezone('UTC', to_timestamp(ws + 30)) AS window_end,
       number, signature, sum(usage) AS total_usage, count(*) AS records
FROM (SELECT *, CAST(epoch(event_time) AS BIGINT) // 30 * 30 AS ws
      FROM consenting WHERE event_time IS NOT NULL)
GROUP BY ws, number, signature
