SELECT coalesce(s.number, n.number) AS number, coalesce(s.signature, n.signature) AS signature,
       coalesce(s.hour, n.hour) AS hour, s.stored_usage, n.average_usage AS new_usage,
       CASE WHEN s.number IS NULL THEN 'added'
            WHEN n.number IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM (SELECT number, signature, hour, avg(average_usage) AS stored_usage
      FROM hour_profiles WHERE year = 2025 AND month = 3 GROUP BY ALL) s
FULL JOIN (SELECT * FROM profile WHERE year = 2025 AND month = 3) n
  ON s.number IS NOT DISTINCT FROM n.number AND s.signature IS NOT DISTINCT FROM n.signature
 AND s.hour IS NOT DISTINCT FROM n.hour
WHERE s.number IS NULL OR n.number IS NULL
   OR (s.stored_usage IS NULL) <> (n.average_usage IS NULL)
   OR abs(s.stored_usage - n.average_usage)
      > 1e-9 * greatest(abs(s.stored_usage), abs(n.average_usage))
