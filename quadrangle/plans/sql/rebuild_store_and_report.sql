WITH used AS (
    SELECT * FROM typed_scorecard
    WHERE year IS NOT NULL AND unitid IS NOT NULL AND opeid IS NOT NULL AND invalid = []
), claims AS (
    SELECT unitid, first(opeid ORDER BY year, row_id) AS opeid,
        last(region ORDER BY year, row_id) AS region, min([year, row_id]) AS claimed_at
    FROM (SELECT * FROM used QUALIFY row_id = min(row_id) OVER (PARTITION BY file_path, opeid))
    GROUP BY unitid
), campuses AS (
    SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY opeid ORDER BY claimed_at) = 1
), classes AS (
    SELECT unitid, last(c21basic ORDER BY year, row_id) AS c21basic
    FROM directory_updates
    WHERE year IS NOT NULL AND c21basic IS NOT NULL
    GROUP BY unitid
)
SELECT u.year, c.region, k.c21basic, count(*) AS tuition_rows,
    avg(tuitionfee_in) AS avg_in_state_tuition, avg(tuitionfee_out) AS avg_out_of_state_tuition
FROM used u
JOIN campuses c ON c.opeid = u.opeid
LEFT JOIN classes k ON k.unitid = c.unitid
GROUP BY ALL
