SELECT year, floor(latitude::DECIMAL(20, 10) * 2)::INT AS lat_cell,
    floor(longitud::DECIMAL(20, 10) * 2)::INT AS lon_cell,
    count(*) AS points, count(DISTINCT unitid) AS institutions,
    avg(tuitionfee_in) AS avg_in_state_tuition, avg(tuitionfee_out) AS avg_out_of_state_tuition,
    max(tuitionfee_in) AS max_in_state_tuition
FROM tuition
JOIN institution USING (opeid)
WHERE year IS NOT NULL AND latitude IS NOT NULL AND longitud IS NOT NULL
GROUP BY ALL
