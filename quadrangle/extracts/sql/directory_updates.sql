-- Each directory file's first record per unitid, among those with both ids and no invalid cell.
SELECT *
FROM typed_directory
WHERE unitid IS NOT NULL AND opeid IS NOT NULL AND invalid = []
QUALIFY row_id = min(row_id) OVER (PARTITION BY file_path, unitid)
