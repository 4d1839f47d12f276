SELECT number, count(*) AS records, sum(usage) AS total_usage,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM lake
WHERE number <> 'number' AND number NOT IN (SELECT number_hash FROM decisions)
GROUP BY number
