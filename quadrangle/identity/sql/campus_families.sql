WITH RECURSIVE uses AS (
    SELECT unitid, opeid
    FROM (
        SELECT unitid, opeid FROM institution
        UNION SELECT unitid, opeid FROM typed_scorecard
        UNION SELECT unitid, opeid FROM typed_directory
    )
    WHERE unitid > 0 AND opeid > 0
), bridges AS (
    SELECT DISTINCT a.opeid, b.opeid AS other FROM uses a JOIN uses b USING (unitid)
), reached (opeid, other) AS (
    SELECT opeid, other FROM bridges
    UNION
    SELECT r.opeid, b.other FROM reached r JOIN bridges b ON b.opeid = r.other
), families AS (
    SELECT r.opeid, min(u.unitid) AS family_id, count(DISTINCT u.unitid) AS family_size,
        count(DISTINCT u.opeid) AS opeid_count
    FROM reached r
    JOIN uses u ON u.opeid = r.other
    GROUP BY r.opeid
)
SELECT DISTINCT unitid, family_id, family_size, opeid_count
FROM uses
JOIN families USING (opeid)
