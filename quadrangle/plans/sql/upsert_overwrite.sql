WITH latest AS (
    SELECT * REPLACE (arg_min(opeid, row_id) OVER (PARTITION BY unitid) AS opeid)
    FROM scorecard_updates
    QUALIFY row_id = max(row_id) OVER (PARTITION BY unitid)
), merged AS (
    SELECT i.*, 'kept' AS action FROM institution i ANTI JOIN latest USING (unitid)
    UNION ALL BY NAME
    SELECT l.unitid, if(i.unitid IS NULL, l.opeid, i.opeid) AS opeid, l.instnm, l.accredagency,
        l.control, l.region, l.main, l.numbranch, l.preddeg, l.highdeg, l.zip, l.city, l.addr,
        latitude, longitud, fips, cbsa, cbsatype, csa, COLUMNS('^c21'), created_at, updated_at,
        if(i.unitid IS NULL, 'inserted', 'updated') AS action
    FROM latest l
    LEFT JOIN institution i ON i.unitid = l.unitid
)
SELECT *, count(opeid) OVER (PARTITION BY opeid) > 1 AS opeid_clash
FROM merged
