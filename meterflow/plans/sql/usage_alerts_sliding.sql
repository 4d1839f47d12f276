SELECT timezone('UTC', to_timestamp(ws)) AS window_start,
       timezone('UTC', to_timestamp(ws + 900)) AS window_end,
       number, signature, sum(usage) AS total_usage
FROM (SELECT c.*, CAST(epoch(c.event_time) AS BIGINT) // 300 * 300 - 300 * k.k AS ws
      FROM consenting c, (SELECT range AS k FROM range(3)) k
      WHERE c.event_time IS NOT NULL)
GROUP BY ws, number, signature
HAVING sum(usage) > 8000
