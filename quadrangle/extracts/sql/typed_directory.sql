-- The directory records with typed cells
-- and the names of the cells that are missing, unreadable or invalid.
SELECT * EXCLUDE (cells),
    cells['unitid']::BIGINT AS unitid,
    cells['opeid']::BIGINT AS opeid,
    cells['instnm'] AS instnm,
    cells['latitude']::DECIMAL(18, 10) AS latitude,
    cells['longitud']::DECIMAL(18, 10) AS longitud,
    cells['fips']::INT AS fips,
    cells['cbsa']::INT AS cbsa,
    cells['cbsatype']::INT AS cbsatype,
    cells['csa']::INT AS csa,
    cells['c21basic']::INT AS c21basic,
    cells['c21ipug']::INT AS c21ipug,
    cells['c21ipgrd']::INT AS c21ipgrd,
    cells['c21ugprf']::INT AS c21ugprf,
    cells['c21enprf']::INT AS c21enprf,
    cells['c21szset']::INT AS c21szset
FROM (
    SELECT row_id, file_path, landed_at, year,
        coalesce(list(column_name) FILTER (is_missing), []) AS missing,
        coalesce(list(column_name) FILTER (rule = 'type'), []) AS unreadable,
        coalesce(list(column_name) FILTER (rule IS NOT NULL), []) AS invalid,
        map_from_entries(list((column_name, filled_value))) AS cells
    FROM extract_cells
    WHERE source = 'directory'
    GROUP BY row_id, file_path, landed_at, year
)
