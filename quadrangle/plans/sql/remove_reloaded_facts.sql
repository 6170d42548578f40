WITH copies (table_name, removed_id, kept_id, opeid, year) AS (
    SELECT 'loan', loan_id, min(loan_id) OVER (
        PARTITION BY opeid, year, cdr2, cdr3, dbrr5_fed_ug_rt), opeid, year
    FROM loan
    UNION ALL
    SELECT 'graduation', graduation_id, min(graduation_id) OVER (
        PARTITION BY opeid, year, ugnonds, grads, md_earn_wne_4yr), opeid, year
    FROM graduation
    UNION ALL
    SELECT 'faculty', faculty_id, min(faculty_id) OVER (
        PARTITION BY opeid, year, avgfacsal), opeid, year
    FROM faculty
    UNION ALL
    SELECT 'admission', admission_id, min(admission_id) OVER (
        PARTITION BY opeid, year, adm_rate, satvrmid, satmtmid, satwrmid, actcmmid, admcon7),
        opeid, year
    FROM admission
    UNION ALL
    SELECT 'tuition', tuition_id, min(tuition_id) OVER (
        PARTITION BY opeid, year, tuitionfee_in, tuitionfee_out, tuitionfee_prog, tuitfte,
            costt4_a, costt4_p), opeid, year
    FROM tuition
)
SELECT * FROM copies WHERE removed_id <> kept_id
