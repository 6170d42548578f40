WITH expected AS (
    SELECT unitid, opeid, table_name, unnest([2019, 2020, 2021, 2022]) AS year
    FROM (
        SELECT *, unnest(['loan', 'graduation', 'faculty', 'admission', 'tuition']) AS table_name
        FROM institution
        WHERE opeid IS NOT NULL
    )
), absent AS (
    SELECT e.*, year - row_number() OVER (PARTITION BY unitid, table_name ORDER BY year) AS run,
        EXISTS (SELECT 1 FROM fact_keys f WHERE f.opeid = e.opeid AND f.year = e.year) AS elsewhere
    FROM expected e
    ANTI JOIN fact_keys USING (table_name, opeid, year)
)
SELECT unitid, opeid, table_name, min(year) AS first_year, max(year) AS last_year,
    bool_or(elsewhere) AS present_elsewhere
FROM absent
GROUP BY unitid, opeid, table_name, run
