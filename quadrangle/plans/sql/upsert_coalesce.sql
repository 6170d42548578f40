WITH latest AS (
    SELECT * FROM directory_updates QUALIFY row_id = max(row_id) OVER (PARTITION BY unitid)
), codes AS (
    SELECT unitid, arg_max(COLUMNS('^c21'), (row_id IS NOT NULL, row_id))
    FROM (SELECT * FROM institution UNION ALL BY NAME SELECT * FROM directory_updates)
    GROUP BY unitid
), merged AS (
    SELECT i.*, 'kept' AS action, false AS replaced
    FROM institution i ANTI JOIN latest USING (unitid)
    UNION ALL BY NAME
    SELECT c.*, l.opeid, l.instnm, accredagency, control, region, main, numbranch, preddeg, highdeg,
        zip, city, addr, l.latitude, l.longitud, l.fips, l.cbsa, l.cbsatype, l.csa,
        if(i.unitid IS NULL, DATE '2026-07-01', i.created_at) AS created_at,
        DATE '2026-07-01' AS updated_at,
        if(i.unitid IS NULL, 'inserted', 'updated') AS action,
        i.opeid IS NOT NULL AND i.opeid <> l.opeid AS replaced
    FROM latest l
    JOIN codes c ON c.unitid = l.unitid
    LEFT JOIN institution i ON i.unitid = l.unitid
)
SELECT * EXCLUDE (replaced), count(opeid) OVER (PARTITION BY opeid) > 1 AS opeid_clash,
    replaced AS opeid_replaced
FROM merged
