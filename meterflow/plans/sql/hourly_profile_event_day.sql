SELECT year(d) AS year, month(d) AS month, number, signature, hour,
       avg(total_usage) AS average_usage
FROM (SELECT CAST(timezone('Europe/Rome', timezone('UTC', event_time)) AS DATE) AS d, number, signature, hour,
             sum(usage) AS total_usage
      FROM typed_full WHERE event_time IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
