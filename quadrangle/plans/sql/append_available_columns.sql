SELECT * FROM institution WHERE false
UNION ALL BY NAME
SELECT unitid, opeid, instnm, latitude, longitud, fips, cbsa, cbsatype, csa,
    DATE '2026-07-01' AS created_at, DATE '2026-07-01' AS updated_at
FROM typed_directory
WHERE unitid IS NOT NULL AND opeid IS NOT NULL
    AND list_has_all(
        ['c21basic', 'c21ipug', 'c21ipgrd', 'c21ugprf', 'c21enprf', 'c21szset'], invalid)
