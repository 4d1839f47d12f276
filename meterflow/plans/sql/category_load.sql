SELECT year, month, signature, hour, sum(average_usage) AS total_average_usage
FROM hour_profiles
GROUP BY ALL
