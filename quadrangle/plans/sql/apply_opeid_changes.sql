-- Each institution's request for a new opeid, its outcome, and the fact rows that it then has.
WITH RECURSIVE kept AS (
    SELECT * FROM typed_directory
    WHERE year IS NOT NULL AND invalid = [] AND opeid > 0
    QUALIFY row_number() OVER (PARTITION BY file_path, unitid ORDER BY row_id) = 1
), newest AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (PARTITION BY unitid ORDER BY year DESC, row_id DESC) = 1
), requests AS (
    SELECT unitid, i.opeid AS old_opeid, n.opeid AS new_opeid,
        row_number() OVER (PARTITION BY n.opeid ORDER BY row_id) = 1 AS wins
    FROM institution i JOIN newest n USING (unitid)
    WHERE n.opeid IS DISTINCT FROM i.opeid
), staying(unitid, opeid) AS (
    SELECT unitid, opeid FROM institution
    WHERE unitid NOT IN (SELECT unitid FROM requests WHERE wins)
    UNION
    SELECT r.unitid, r.old_opeid FROM requests r JOIN staying s ON r.new_opeid = s.opeid
), decided AS (
    SELECT unitid, old_opeid, new_opeid, CASE
        WHEN NOT wins THEN 'contested'
        WHEN unitid IN (SELECT unitid FROM staying) THEN 'blocked'
        ELSE 'applied'
    END AS outcome
    FROM requests
), moved AS (
    SELECT table_name, coalesce(d.new_opeid, f.opeid) AS opeid
    FROM fact_keys f
    LEFT JOIN (SELECT * FROM decided WHERE outcome = 'applied') d ON f.opeid = d.old_opeid
)
SELECT unitid, old_opeid, new_opeid, outcome,
    count(*) FILTER (table_name = 'loan') AS loan_rows,
    count(*) FILTER (table_name = 'graduation') AS graduation_rows,
    count(*) FILTER (table_name = 'faculty') AS faculty_rows,
    count(*) FILTER (table_name = 'admission') AS admission_rows,
    count(*) FILTER (table_name = 'tuition') AS tuition_rows
FROM decided LEFT JOIN moved ON opeid = if(outcome = 'applied', new_opeid, old_opeid)
GROUP BY ALL
