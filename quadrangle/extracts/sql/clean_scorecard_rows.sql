SELECT * EXCLUDE (file_path, landed_at, missing, unreadable, invalid),
    satvrmid::BIGINT + satmtmid + satwrmid AS satcmmid,
    len(unreadable)::INT AS unreadable_cells
FROM typed_scorecard
WHERE NOT list_contains(missing, 'opeid')
