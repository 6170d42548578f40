SELECT unitid, opeid, year, instnm, control, region, c21basic,
    max(figure) FILTER (measure = 'tuitionfee_in') AS tuitionfee_in,
    max(figure) FILTER (measure = 'tuitionfee_out') AS tuitionfee_out,
    max(figure) FILTER (measure = 'costt4_a') AS costt4_a,
    max(figure) FILTER (measure = 'adm_rate') AS adm_rate,
    max(figure) FILTER (measure = 'avgfacsal') AS avgfacsal,
    max(figure) FILTER (measure = 'grads') AS grads,
    max(figure) FILTER (measure = 'md_earn_wne_4yr') AS md_earn_wne_4yr,
    max(figure) FILTER (measure = 'dbrr5_fed_ug_rt') AS dbrr5_fed_ug_rt
FROM institution
JOIN (SELECT DISTINCT opeid, year FROM fact_keys WHERE year IS NOT NULL) USING (opeid)
LEFT JOIN yearly_figures USING (opeid, year)
GROUP BY 1, 2, 3, 4, 5, 6, 7
