SELECT year, opeid, instnm AS institution_name, tuitionfee_in AS in_state_tuition,
    tuitionfee_out AS out_of_state_tuition, dbrr5_fed_ug_rt AS loan_repayment_rate
FROM (
    SELECT opeid FROM tuition GROUP BY opeid
    ORDER BY avg(tuitionfee_in) DESC NULLS FIRST, opeid NULLS LAST LIMIT 5
)
JOIN tuition USING (opeid)
LEFT JOIN loan USING (opeid, year)
LEFT JOIN institution USING (opeid)
ORDER BY year NULLS LAST, opeid
