WITH states AS (
    SELECT *, [coalesce(year, -1), coalesce(row_id, 0)] AS age
    FROM (
        SELECT * FROM institution
        UNION ALL BY NAME
        SELECT * FROM directory_updates WHERE year IS NOT NULL
    )
), newest AS (
    SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY unitid ORDER BY age DESC) = 1
), codes AS (
    SELECT unitid, arg_max(COLUMNS('^c21'), age) FROM states GROUP BY unitid
)
SELECT i.unitid, i.opeid, n.instnm, n.latitude, n.longitud, n.fips, n.cbsa, n.cbsatype, n.csa,
    c.* EXCLUDE (unitid), n.year AS source_year, n.row_id AS source_row_id
FROM institution i
JOIN newest n ON n.unitid = i.unitid
JOIN codes c ON c.unitid = i.unitid
