-- Each scorecard file's first record per opeid, among those with both ids and sound descriptions.
SELECT *
FROM typed_scorecard
WHERE unitid IS NOT NULL AND opeid IS NOT NULL
    AND NOT list_has_any(invalid, ['instnm', 'accredagency', 'control', 'region', 'main',
        'numbranch', 'preddeg', 'highdeg', 'zip', 'city', 'addr'])
QUALIFY row_id = min(row_id) OVER (PARTITION BY file_path, opeid)
