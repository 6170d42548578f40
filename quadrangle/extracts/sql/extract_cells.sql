-- Every cell of both extracts: whether it is missing, the rule it breaks, and its value as text.
WITH cells AS (
    SELECT 'scorecard' AS source, *,
        try_cast(regexp_extract(regexp_extract(file_path, '[^/]*$'),
            'MERGED_?([0-9]{4})_[0-9]{2}_', 1) AS INT) + 1 AS year
    FROM scorecard_rows UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, file_path, landed_at))))
    UNION ALL
    SELECT 'directory', *,
        try_cast(regexp_extract(regexp_extract(file_path, '[^/]*$'), '[0-9]{4}') AS INT)
    FROM directory_rows UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, file_path, landed_at))))
), parsed AS (
    SELECT *,
        CASE
            WHEN column_name IN ('unitid', 'opeid') THEN 'id'
            WHEN column_name IN ('instnm', 'accredagency', 'zip', 'city', 'addr', 'admcon7')
                THEN 'text'
            WHEN column_name = 'main' THEN 'flag'
            WHEN column_name IN ('latitude', 'longitud', 'cdr2', 'cdr3') THEN 'decimal'
            WHEN column_name IN ('dbrr5_fed_ug_rt', 'adm_rate') THEN 'rate'
            WHEN column_name IN ('control', 'region', 'numbranch', 'preddeg', 'highdeg')
                OR source = 'directory' THEN 'code'
            ELSE 'whole'
        END AS kind,
        regexp_full_match(cell, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND NOT (kind = 'id' AND regexp_matches(cell, '[.eE]')) AS is_number,
        if(is_number, try_cast(trim(cell) AS DECIMAL(38, 18)), NULL) AS number,
        coalesce(number = -999, false) AS is_sentinel,
        cell IS NULL
            OR is_sentinel
            OR cell IN ('', ' ', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None',
                'n/a', 'nan', 'null')
            OR (source = 'scorecard' AND cell = 'PrivacySuppressed')
            OR (kind <> 'text' AND regexp_full_match(cell, '(?i)[+-]?inf(inity)?'))
            OR (kind <> 'text' AND is_number AND coalesce(
                number NOT BETWEEN -9223372036854775808.0 AND 9223372036854775807.0, true))
            AS is_missing
    FROM cells
), typed AS (
    SELECT *,
        CASE
            WHEN is_missing THEN NULL
            WHEN kind = 'text' THEN cell
            WHEN NOT is_number THEN NULL
            WHEN kind = 'rate' THEN trim(cell)
            WHEN kind = 'decimal'
                THEN if(abs(round(number, 10)) < 1e8, round(number, 10), NULL)::VARCHAR
            WHEN kind = 'flag' THEN CASE number WHEN 1 THEN 'true' WHEN 0 THEN 'false' END
            WHEN kind = 'id' OR column_name = 'actcmmid'
                THEN try_cast(trunc(number) AS BIGINT)::VARCHAR
            WHEN kind = 'whole' OR number = trunc(number)
                THEN try_cast(trunc(number) AS INT)::VARCHAR
        END AS value
    FROM parsed
)
SELECT source, row_id, file_path, landed_at, year, column_name, cell, is_sentinel, is_missing,
    if(is_missing AND kind = 'whole', '0', typed.value) AS filled_value,
    CASE
        WHEN is_missing THEN if(column_name IN ('unitid', 'instnm'), 'required', NULL)
        WHEN value IS NULL THEN 'type'
        WHEN length(cell) > CASE column_name WHEN 'instnm' THEN 255 WHEN 'accredagency' THEN 255
            WHEN 'zip' THEN 10 WHEN 'city' THEN 30 WHEN 'addr' THEN 100 END THEN 'length'
        WHEN (column_name = 'control' AND number NOT BETWEEN 1 AND 3)
            OR (column_name = 'region' AND number NOT BETWEEN 0 AND 9)
            OR (column_name IN ('preddeg', 'highdeg') AND number NOT BETWEEN 0 AND 4) THEN 'domain'
    END AS rule
FROM typed
