SELECT year, control,
    CASE WHEN rate < 0.25 THEN 'high' WHEN rate < 0.75 THEN 'medium' WHEN rate >= 0.75 THEN 'low'
        ELSE 'unreported' END AS selectivity,
    count(*) AS institutions, avg(figure) AS mean_earnings, median(figure) AS median_earnings
FROM yearly_figures
JOIN institution USING (opeid)
LEFT JOIN (SELECT opeid, year, min(adm_rate) AS rate FROM admission GROUP BY ALL)
    USING (opeid, year)
WHERE measure = 'md_earn_wne_4yr'
GROUP BY ALL
