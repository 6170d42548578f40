SELECT opeid, count(*)::INT AS years_used, max(year) + 1 AS forecast_year,
    arg_max(figure, year) AS last_tuition,
    regr_intercept(figure, year::BIGINT - latest - 1) AS forecast_tuition
FROM (
    SELECT *, max(year) OVER (PARTITION BY opeid) AS latest
    FROM yearly_figures
    WHERE measure = 'tuitionfee_in'
)
GROUP BY opeid
HAVING count(*) >= 2
