WITH offers AS (
    SELECT s.*, i.opeid IS NULL AS is_unknown, unnest([
        {table_name: 'loan', measures: ['cdr2', 'cdr3', 'dbrr5_fed_ug_rt']},
        {table_name: 'graduation', measures: ['ugnonds', 'grads', 'md_earn_wne_4yr']},
        {table_name: 'faculty', measures: ['avgfacsal']},
        {table_name: 'admission', measures: ['adm_rate', 'satvrmid', 'satmtmid', 'satwrmid',
            'actcmmid', 'admcon7']},
        {table_name: 'tuition', measures: ['tuitionfee_in', 'tuitionfee_out', 'tuitionfee_prog',
            'tuitfte', 'costt4_a', 'costt4_p']}], max_depth := 2)
    FROM typed_scorecard s
    LEFT JOIN institution i ON i.opeid = s.opeid
)
SELECT file_path, table_name,
    count(*) FILTER (NOT list_contains(missing, 'opeid')) AS offered_rows,
    count(*) FILTER (NOT list_contains(missing, 'opeid')
        AND (year IS NULL OR is_unknown OR list_has_any(unreadable, measures))) AS bad_rows,
    if(bad_rows = 0, offered_rows, 0) AS appended_rows
FROM offers
GROUP BY file_path, table_name
