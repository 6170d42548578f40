SELECT grouping(year) = 0 AS by_year, grouping(control) = 0 AS by_control,
    grouping(region) = 0 AS by_region, year, control, region,
    count(*) AS tuition_rows, count(DISTINCT opeid) AS opeid_count,
    avg(tuitionfee_in) AS avg_in_state_tuition, avg(tuitionfee_out) AS avg_out_of_state_tuition
FROM tuition
LEFT JOIN institution USING (opeid)
GROUP BY CUBE (year, control, region)
HAVING count(*) > 0
