WITH latest AS (
    SELECT *, arg_min(unitid, row_id) OVER same AS claimed, min(row_id) OVER same AS claimed_at
    FROM typed_directory
    WHERE unitid IS NOT NULL AND opeid IS NOT NULL AND invalid = []
    WINDOW same AS (PARTITION BY opeid)
    QUALIFY row_id = max(row_id) OVER same
), inserted AS (
    SELECT opeid, claimed AS unitid
    FROM latest ANTI JOIN institution USING (opeid)
    WHERE claimed NOT IN (SELECT unitid FROM institution)
    QUALIFY claimed_at = min(claimed_at) OVER (PARTITION BY claimed)
), attributes AS (
    SELECT opeid, instnm, latitude, longitud, fips, cbsa, cbsatype, csa, COLUMNS('^c21'),
        DATE '2026-07-01' AS updated_at
    FROM latest
)
SELECT i.*, 'kept' AS action FROM institution i ANTI JOIN latest USING (opeid)
UNION ALL BY NAME
SELECT a.*, unitid, accredagency, control, region, main, numbranch, preddeg, highdeg, zip, city,
    addr, created_at, 'updated' AS action
FROM attributes a JOIN institution i ON i.opeid = a.opeid
UNION ALL BY NAME
SELECT a.*, unitid, DATE '2026-07-01' AS created_at, 'inserted' AS action
FROM attributes a JOIN inserted n ON n.opeid = a.opeid
