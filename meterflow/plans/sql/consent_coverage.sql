SELECT t.year, t.month,
       CASE WHEN d.number_hash IS NULL THEN 'unlisted'
            WHEN d.consents THEN 'consenting' ELSE 'refused' END AS status,
       count(DISTINCT t.number) AS subscribers, count(*) AS records, sum(t.usage) AS total_usage
FROM typed t LEFT JOIN decisions d ON t.number = d.number_hash
GROUP BY ALL
