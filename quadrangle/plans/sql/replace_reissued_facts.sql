WITH winners AS (
    SELECT * FROM typed_scorecard SEMI JOIN institution USING (opeid)
    WHERE year IS NOT NULL AND invalid = []
    QUALIFY file_path = arg_max(file_path, row_id) OVER (PARTITION BY opeid, year)
)
SELECT 'stored' AS origin, tuition_id AS origin_id, opeid, year,
    tuitionfee_in, tuitionfee_out, tuitionfee_prog, tuitfte, costt4_a, costt4_p
FROM tuition ANTI JOIN winners USING (opeid, year)
UNION ALL
SELECT 'extract', row_id, opeid, year,
    tuitionfee_in, tuitionfee_out, tuitionfee_prog, tuitfte, costt4_a, costt4_p
FROM winners
