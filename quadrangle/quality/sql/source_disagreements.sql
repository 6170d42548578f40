WITH claims AS (
    SELECT *, translate(regexp_replace(instnm, '^ +| +$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (
        SELECT 'scorecard' AS source, row_id, unitid, year, opeid, instnm FROM typed_scorecard
        UNION ALL
        SELECT 'directory', row_id, unitid, year, opeid, instnm FROM typed_directory
    )
    WHERE unitid IS NOT NULL AND year IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY source, unitid, year)
), s AS (
    SELECT * FROM claims WHERE source = 'scorecard'
), d AS (
    SELECT * FROM claims WHERE source = 'directory'
)
SELECT unitid, year,
    CASE
        WHEN d.row_id IS NULL THEN 'only_scorecard'
        WHEN s.row_id IS NULL THEN 'only_directory'
        WHEN s.opeid IS DISTINCT FROM d.opeid THEN 'opeid_differs'
        WHEN s.folded IS DISTINCT FROM d.folded THEN 'name_differs'
        WHEN s.instnm IS DISTINCT FROM d.instnm THEN 'name_format'
    END AS finding,
    s.opeid AS scorecard_opeid, d.opeid AS directory_opeid,
    s.instnm AS scorecard_name, d.instnm AS directory_name
FROM s FULL JOIN d USING (unitid, year)
WHERE finding IS NOT NULL AND year IN (SELECT year FROM s INTERSECT SELECT year FROM d)
