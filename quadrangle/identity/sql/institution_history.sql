WITH yearly AS (
    SELECT *, struct_pack(opeid, instnm, accredagency, control, region, addr) AS state
    FROM typed_scorecard
    WHERE year IS NOT NULL AND unitid IS NOT NULL AND opeid IS NOT NULL
        AND NOT list_has_any(invalid, ['instnm', 'accredagency', 'control', 'region', 'main',
            'numbranch', 'preddeg', 'highdeg', 'zip', 'city', 'addr'])
    QUALIFY row_id = max(row_id) OVER (PARTITION BY unitid, year)
), starts AS (
    SELECT * FROM yearly
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY unitid ORDER BY year)
)
SELECT unitid, (row_number() OVER campus)::INT AS version_no, opeid, instnm, accredagency, control,
    region, addr, year AS from_year, lead(year) OVER campus AS until_year
FROM starts
WINDOW campus AS (PARTITION BY unitid ORDER BY year)
