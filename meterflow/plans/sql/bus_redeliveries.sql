SELECT CAST(timezone('Europe/Rome', timezone('UTC', delivery_time)) AS DATE) AS delivery_date,
       count(*) AS deliveries, count(DISTINCT message_id) AS distinct_messages,
       count(*) FILTER (WHERE delivery_attempt > 1) AS redeliveries,
       max(delivery_attempt) AS max_attempt
FROM (SELECT * REPLACE (timezone('UTC', delivery_time) AS delivery_time) FROM bus_messages)
GROUP BY ALL
