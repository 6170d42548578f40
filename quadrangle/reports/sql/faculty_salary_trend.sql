SELECT year, avgfacsal AS avg_faculty_salary, instnm AS institution_name
FROM faculty
LEFT JOIN institution USING (opeid)
WHERE opeid IN (SELECT * FROM range(9000100, 9001001, 100))
ORDER BY year NULLS LAST, instnm NULLS LAST
