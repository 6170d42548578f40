-- The scorecard records with typed cells, missing whole measures as 0,
-- and the names of the cells that are missing, unreadable or invalid.
SELECT * EXCLUDE (cells),
    cells['unitid']::BIGINT AS unitid,
    cells['opeid']::BIGINT AS opeid,
    cells['instnm'] AS instnm,
    cells['accredagency'] AS accredagency,
    cells['control']::INT AS control,
    cells['region']::INT AS region,
    cells['main']::BOOLEAN AS main,
    cells['numbranch']::INT AS numbranch,
    cells['preddeg']::INT AS preddeg,
    cells['highdeg']::INT AS highdeg,
    cells['zip'] AS zip,
    cells['city'] AS city,
    cells['addr'] AS addr,
    cells['cdr2']::DECIMAL(18, 10) AS cdr2,
    cells['cdr3']::DECIMAL(18, 10) AS cdr3,
    cells['dbrr5_fed_ug_rt']::DOUBLE AS dbrr5_fed_ug_rt,
    cells['ugnonds']::INT AS ugnonds,
    cells['grads']::INT AS grads,
    cells['md_earn_wne_4yr']::INT AS md_earn_wne_4yr,
    cells['avgfacsal']::INT AS avgfacsal,
    cells['adm_rate']::DOUBLE AS adm_rate,
    cells['satvrmid']::INT AS satvrmid,
    cells['satmtmid']::INT AS satmtmid,
    cells['satwrmid']::INT AS satwrmid,
    cells['actcmmid']::DOUBLE AS actcmmid,
    cells['admcon7'] AS admcon7,
    cells['tuitionfee_in']::INT AS tuitionfee_in,
    cells['tuitionfee_out']::INT AS tuitionfee_out,
    cells['tuitionfee_prog']::INT AS tuitionfee_prog,
    cells['tuitfte']::INT AS tuitfte,
    cells['costt4_a']::INT AS costt4_a,
    cells['costt4_p']::INT AS costt4_p
FROM (
    SELECT row_id, file_path, landed_at, year,
        coalesce(list(column_name) FILTER (is_missing), []) AS missing,
        coalesce(list(column_name) FILTER (rule = 'type'), []) AS unreadable,
        coalesce(list(column_name) FILTER (rule IS NOT NULL), []) AS invalid,
        map_from_entries(list((column_name, filled_value))) AS cells
    FROM extract_cells
    WHERE source = 'scorecard'
    GROUP BY row_id, file_path, landed_at, year
)
