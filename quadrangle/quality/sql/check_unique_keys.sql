SELECT row_id, file_path, 'unitid_absent' AS rule, NULL::BIGINT AS key_value,
    NULL::BIGINT AS group_size
FROM typed_scorecard WHERE unitid IS NULL
UNION ALL
SELECT row_id, file_path, 'unitid_repeated', unitid,
    count(unitid) OVER (PARTITION BY file_path, unitid) AS n
FROM typed_scorecard QUALIFY n > 1
UNION ALL
SELECT row_id, file_path, 'opeid_repeated', opeid,
    count(opeid) OVER (PARTITION BY file_path, opeid) AS n
FROM typed_scorecard QUALIFY n > 1
UNION ALL
SELECT row_id, file_path, 'opeid_taken', s.opeid, NULL
FROM typed_scorecard s JOIN institution i ON i.opeid = s.opeid AND i.unitid <> s.unitid
