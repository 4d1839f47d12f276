SELECT CAST(timezone('Europe/Rome', timezone('UTC', delivery_time)) AS DATE) AS delivery_date,
       reason, count(*) AS messages
FROM bus_checked WHERE reason IS NOT NULL
GROUP BY ALL
