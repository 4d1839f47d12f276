SELECT d.day, d.number, d.signature, d.hour, d.total_usage, b.baseline,
       CASE WHEN b.baseline <> 0 THEN d.total_usage / b.baseline END AS ratio
FROM daily d
JOIN (SELECT number, signature, hour, avg(average_usage) AS baseline
      FROM hour_profiles
      WHERE year = 2024 AND month = 12 AND average_usage IS NOT NULL
      GROUP BY ALL) b
  ON d.number = b.number AND d.signature = b.signature AND d.hour = b.hour
WHERE d.year = 2025 AND d.month = 1 AND d.total_usage IS NOT NULL
