WITH sizes AS (
    SELECT year,
        count(DISTINCT control) AS institutions_by_control,
        count(DISTINCT region) AS institutions_by_region,
        count(DISTINCT [region, c21basic]) FILTER (tuition_id IS NOT NULL)
            AS tuition_by_region_class,
        least(5, count(DISTINCT [instnm]) FILTER (repays)) AS best_loan_repayment,
        least(5, count(DISTINCT [instnm]) FILTER (repays)) AS worst_loan_repayment,
        count(*) FILTER (latitude IS NOT NULL AND longitud IS NOT NULL) AS geo_in_state_tuition,
        count(*) FILTER (latitude IS NOT NULL AND longitud IS NOT NULL) AS geo_out_of_state_tuition
    FROM (SELECT unnest([2019, 2020, 2021, 2022]) AS year)
    LEFT JOIN tuition USING (year)
    LEFT JOIN institution USING (opeid)
    LEFT JOIN (SELECT opeid, bool_or(dbrr5_fed_ug_rt > 0) AS repays FROM loan GROUP BY opeid)
        USING (opeid)
    GROUP BY year
)
SELECT report, year, row_count
FROM sizes UNPIVOT (row_count FOR report IN (COLUMNS(* EXCLUDE (year))))
