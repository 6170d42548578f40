SELECT i.unitid, i.opeid AS old_opeid, d.new_opeid, h.unitid AS held_by,
    count(*) FILTER (table_name = 'loan') AS loan_rows,
    count(*) FILTER (table_name = 'graduation') AS graduation_rows,
    count(*) FILTER (table_name = 'faculty') AS faculty_rows,
    count(*) FILTER (table_name = 'admission') AS admission_rows,
    count(*) FILTER (table_name = 'tuition') AS tuition_rows
FROM institution i
JOIN (SELECT unitid, arg_max(opeid, row_id) AS new_opeid FROM directory_updates GROUP BY unitid) d
    ON d.unitid = i.unitid AND d.new_opeid <> i.opeid
LEFT JOIN institution h ON h.opeid = d.new_opeid
LEFT JOIN fact_keys f ON f.opeid = i.opeid
GROUP BY 1, 2, 3, 4
