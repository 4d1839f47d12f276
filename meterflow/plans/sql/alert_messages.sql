SELECT strftime(timezone('Europe/Rome', to_timestamp(ws)), '%Y-%m-%d %H:%M:%S') || ','
       || strftime(timezone('Europe/Rome', to_timestamp(ws + 30)), '%Y-%m-%d %H:%M:%S') || ','
       || right(number, 4) || ',' || coalesce(signature, '') || ','
       || printf('%.1f', sum(usage)) AS message
FROM (SELECT *, CAST(epoch(event_time) AS BIGINT) // 30 * 30 AS ws
      FROM consenting WHERE event_time IS NOT NULL)
GROUP BY ws, number, signature
HAVING sum(usage) > 8000
