SELECT number FROM lake
WHERE number <> 'number'
GROUP BY number
HAVING count(*) > 0.01 * (SELECT count(*) FROM lake WHERE number <> 'number')
