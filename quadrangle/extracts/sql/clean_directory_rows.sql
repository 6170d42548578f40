SELECT * EXCLUDE (file_path, landed_at, missing, unreadable, invalid),
    DATE '2026-07-01' AS created_at,
    DATE '2026-07-01' AS updated_at,
    len(unreadable)::INT AS unreadable_cells
FROM typed_directory
WHERE NOT list_has_any(missing, ['unitid', 'opeid'])
