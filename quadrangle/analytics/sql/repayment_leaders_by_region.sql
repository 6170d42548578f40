SELECT year, region, performance_category,
    (row_number() OVER (
        PARTITION BY year, region, performance_category
        ORDER BY round(if(performance_category = 'Best Performing', -figure, figure), 12), unitid
    ))::INT AS place,
    unitid, instnm, figure AS repayment_rate
FROM (
    SELECT *, unnest(['Best Performing', 'Worst Performing']) AS performance_category
    FROM institution
)
JOIN yearly_figures USING (opeid)
WHERE measure = 'dbrr5_fed_ug_rt' AND region IS NOT NULL
QUALIFY place <= 5
