SELECT e.number, count(*) AS rows,
       count(DISTINCT e.consent) + max(CASE WHEN e.consent IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       any_value(d.consent) AS resolved, any_value(d.consents) AS consents
FROM consent_entries e JOIN decisions d ON e.number = d.number
GROUP BY e.number
HAVING count(DISTINCT e.consent) + max(CASE WHEN e.consent IS NULL THEN 1 ELSE 0 END) >= 2
