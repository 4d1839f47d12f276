SELECT strftime(timezone('Europe/Rome', to_timestamp(ws)), '%Y-%m-%d %H:%M:%S') || ','
       || strftime(timezone('Europe/Rome', to_timestamp(ws + 60)), '%Y-%m-%d %H:%M:%S') || ','
       || right(number, 4) || ',' || CAST(count(*) AS VARCHAR) AS message
FROM (SELECT *, CAST(epoch(event_time) AS BIGINT) // 60 * 60 AS ws
      FROM consenting WHERE delay > 100)
GROUP BY ws, number
