SELECT year, avg(tuitionfee_in) AS avg_in_state_tuition,
    avg(dbrr5_fed_ug_rt) AS avg_loan_repayment_rate
FROM tuition
LEFT JOIN loan USING (opeid, year)
GROUP BY year
ORDER BY year NULLS LAST
