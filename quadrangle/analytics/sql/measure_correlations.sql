WITH figures AS (
    SELECT * FROM yearly_figures
    WHERE measure IN (
        'adm_rate', 'avgfacsal', 'dbrr5_fed_ug_rt', 'md_earn_wne_4yr', 'tuitionfee_in')
)
SELECT a.year, a.measure AS measure_a, b.measure AS measure_b, count(*) AS opeid_count,
    CASE WHEN count(DISTINCT round(a.figure, 12)) > 1 AND count(DISTINCT round(b.figure, 12)) > 1
        THEN corr(a.figure, b.figure) END AS correlation
FROM figures a
JOIN figures b ON a.opeid = b.opeid AND a.year = b.year AND a.measure < b.measure
GROUP BY 1, 2, 3
