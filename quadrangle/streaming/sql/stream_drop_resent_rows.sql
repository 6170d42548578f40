SELECT DISTINCT t.year, r.* EXCLUDE (row_id, file_path, landed_at)
FROM scorecard_rows r
JOIN typed_scorecard t ON t.row_id = r.row_id
