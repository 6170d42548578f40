SELECT unitid, year, c21basic, figure AS salary, count(*) OVER peers AS peer_count,
    rank() OVER (PARTITION BY year, c21basic ORDER BY figure DESC) AS salary_rank,
    median(figure) OVER peers AS peer_median, figure / median(figure) OVER peers AS ratio_to_median
FROM yearly_figures
JOIN institution USING (opeid)
WHERE measure = 'avgfacsal'
WINDOW peers AS (PARTITION BY year, c21basic)
