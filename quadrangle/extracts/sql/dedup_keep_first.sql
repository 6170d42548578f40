SELECT f.*, r.* EXCLUDE (row_id, file_path, landed_at, opeid)
FROM (
    SELECT min(row_id) AS row_id, file_path, opeid, count(*) AS group_size
    FROM typed_scorecard
    WHERE opeid IS NOT NULL
    GROUP BY file_path, opeid
) f
JOIN scorecard_rows r ON r.row_id = f.row_id
