SELECT region AS state, c21basic AS carnegie_classification,
    avg(tuitionfee_in) AS avg_in_state_tuition, avg(tuitionfee_out) AS avg_out_of_state_tuition
FROM tuition
LEFT JOIN institution USING (opeid)
WHERE year = 2019
GROUP BY ALL
ORDER BY 1 NULLS LAST, 2 NULLS LAST
