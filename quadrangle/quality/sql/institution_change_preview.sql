WITH latest AS (
    SELECT * FROM scorecard_updates QUALIFY row_id = max(row_id) OVER (PARTITION BY unitid)
), stored AS (
    SELECT *
    FROM (
        SELECT unitid, instnm, accredagency, control::VARCHAR AS control, region::VARCHAR AS region,
            main::VARCHAR AS main, numbranch::VARCHAR AS numbranch, preddeg::VARCHAR AS preddeg,
            highdeg::VARCHAR AS highdeg, zip, city, addr
        FROM institution
    ) UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (unitid))))
)
SELECT s.unitid, s.column_name, s.old_value, c.filled_value AS new_value, l.row_id, l.year
FROM stored s
JOIN latest l ON l.unitid = s.unitid
JOIN extract_cells c
    ON c.source = 'scorecard' AND c.row_id = l.row_id AND c.column_name = s.column_name
WHERE s.old_value IS DISTINCT FROM c.filled_value
