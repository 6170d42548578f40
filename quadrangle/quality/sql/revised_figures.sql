WITH figures AS (
    SELECT row_id, unitid, year, measure, if(list_contains(missing, measure), NULL, filled) AS value
    FROM (
        SELECT row_id, unitid, year, missing, unreadable, COLUMNS([
            'cdr2', 'cdr3', 'dbrr5_fed_ug_rt', 'ugnonds', 'grads', 'md_earn_wne_4yr', 'avgfacsal',
            'adm_rate', 'satvrmid', 'satmtmid', 'satwrmid', 'actcmmid', 'tuitionfee_in',
            'tuitionfee_out', 'tuitionfee_prog', 'tuitfte', 'costt4_a', 'costt4_p'])::DOUBLE
        FROM typed_scorecard
        WHERE unitid IS NOT NULL AND year IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (
        filled FOR measure IN (COLUMNS(* EXCLUDE (row_id, unitid, year, missing, unreadable))))
    QUALIFY NOT bool_or(list_contains(unreadable, measure)) OVER (PARTITION BY row_id)
)
SELECT unitid, year, measure,
    first(value ORDER BY row_id) AS old_value, last(value ORDER BY row_id) AS new_value,
    min(row_id) AS old_row_id, max(row_id) AS new_row_id
FROM figures
GROUP BY unitid, year, measure
HAVING old_value IS DISTINCT FROM new_value
