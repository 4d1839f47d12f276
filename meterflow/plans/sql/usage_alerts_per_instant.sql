SELECT timezone('UTC', to_timestamp(CAST(epoch(event_time) AS BIGINT) // 30 * 30)) AS window_start,
       timezone('UTC', to_timestamp(CAST(epoch(event_time) AS BIGINT) // 30 * 30 + 30)) AS window_end,
       number, signature, event_time, sum(usage) AS total_usage
FROM consenting WHERE event_time IS NOT NULL
GROUP BY ALL
HAVING sum(usage) > 8000
