WITH pairs AS (
    SELECT year, instnm AS institution_name, tuitionfee_in::DOUBLE AS in_state_tuition,
        dbrr5_fed_ug_rt AS loan_repayment_rate
    FROM (
        SELECT opeid FROM tuition GROUP BY opeid
        ORDER BY avg(tuitionfee_in) DESC NULLS FIRST, opeid NULLS LAST LIMIT 5
    )
    JOIN tuition USING (opeid)
    LEFT JOIN loan USING (opeid, year)
    JOIN institution USING (opeid)
)
SELECT series, institution_name, year, count(*) AS observations, avg(value) AS mean_value
FROM pairs UNPIVOT (value FOR series IN (in_state_tuition, loan_repayment_rate))
WHERE year IS NOT NULL
GROUP BY ALL
