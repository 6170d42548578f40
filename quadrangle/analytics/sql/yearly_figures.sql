-- Per opeid, year and measure: the mean of the stored values above 0.
SELECT opeid, year, measure, avg(value) AS figure
FROM (
    SELECT opeid, year, 'tuitionfee_in' AS measure, tuitionfee_in::DOUBLE AS value FROM tuition
    UNION ALL SELECT opeid, year, 'tuitionfee_out', tuitionfee_out FROM tuition
    UNION ALL SELECT opeid, year, 'costt4_a', costt4_a FROM tuition
    UNION ALL SELECT opeid, year, 'adm_rate', adm_rate FROM admission
    UNION ALL SELECT opeid, year, 'avgfacsal', avgfacsal FROM faculty
    UNION ALL SELECT opeid, year, 'grads', grads FROM graduation
    UNION ALL SELECT opeid, year, 'md_earn_wne_4yr', md_earn_wne_4yr FROM graduation
    UNION ALL SELECT opeid, year, 'dbrr5_fed_ug_rt', dbrr5_fed_ug_rt FROM loan
)
WHERE value > 0 AND opeid IS NOT NULL AND year IS NOT NULL
GROUP BY opeid, year, measure
