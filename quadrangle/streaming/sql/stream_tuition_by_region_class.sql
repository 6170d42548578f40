SELECT year, region AS state, c21basic AS carnegie_classification, count(*) AS tuition_rows,
    avg(tuitionfee_in) AS avg_in_state_tuition, avg(tuitionfee_out) AS avg_out_of_state_tuition
FROM tuition
LEFT JOIN institution USING (opeid)
GROUP BY ALL
