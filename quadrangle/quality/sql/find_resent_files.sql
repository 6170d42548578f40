WITH records AS (
    SELECT source, file_path, year, landed_at, list(cell ORDER BY column_name) AS cells
    FROM extract_cells
    GROUP BY source, file_path, year, landed_at, row_id
), files AS (
    SELECT source, file_path, year AS file_year, min(landed_at) AS landed_at,
        count(*) AS records, list(cells ORDER BY cells) AS content
    FROM records
    GROUP BY source, file_path, year
)
SELECT source, file_path, file_year, records,
    first_value(file_path) OVER copies AS original_path,
    first_value(file_year) OVER copies AS original_year
FROM files
WINDOW copies AS (PARTITION BY source, content ORDER BY landed_at, file_path)
QUALIFY file_path <> original_path
