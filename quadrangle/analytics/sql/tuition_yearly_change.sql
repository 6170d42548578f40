WITH fees AS (SELECT * FROM yearly_figures WHERE measure = 'tuitionfee_in')
SELECT f.opeid, f.year, f.figure AS avg_tuition, p.figure AS previous_tuition,
    f.figure / p.figure AS yearly_ratio, min(f.year) OVER (PARTITION BY f.opeid) AS first_year,
    f.figure / arg_min(f.figure, f.year) OVER (PARTITION BY f.opeid) AS ratio_to_first
FROM fees f
LEFT JOIN fees p ON p.opeid = f.opeid AND p.year = f.year::BIGINT - 1
