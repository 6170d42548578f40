SELECT row_id, file_path, year, s.opeid,
    if(i.unitid IS NULL, 'unknown_campus', 'opeid_changed') AS cause, i.opeid AS stored_opeid
FROM typed_scorecard s
LEFT JOIN institution i ON i.unitid = s.unitid
WHERE s.opeid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM institution h WHERE h.opeid = s.opeid)
