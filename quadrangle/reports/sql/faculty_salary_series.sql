SELECT instnm AS institution_name, year, count(*) AS observations, avg(avgfacsal) AS mean_salary
FROM faculty
JOIN institution USING (opeid)
WHERE opeid IN (SELECT * FROM range(9000100, 9001001, 100))
    AND year IS NOT NULL AND avgfacsal IS NOT NULL
GROUP BY ALL
