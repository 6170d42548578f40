WITH loaded AS (
    SELECT * FROM typed_scorecard SEMI JOIN institution USING (opeid)
    WHERE year IS NOT NULL AND invalid = []
), final (table_name, year, is_added, measure) AS (
    SELECT 'loan', year, false, dbrr5_fed_ug_rt FROM loan
    UNION ALL SELECT 'loan', year, true, dbrr5_fed_ug_rt FROM loaded
    UNION ALL SELECT 'graduation', year, false, md_earn_wne_4yr FROM graduation
    UNION ALL SELECT 'graduation', year, true, md_earn_wne_4yr FROM loaded
    UNION ALL SELECT 'faculty', year, false, avgfacsal FROM faculty
    UNION ALL SELECT 'faculty', year, true, avgfacsal FROM loaded
    UNION ALL SELECT 'admission', year, false, adm_rate FROM admission
    UNION ALL SELECT 'admission', year, true, adm_rate FROM loaded
    UNION ALL SELECT 'tuition', year, false, tuitionfee_in FROM tuition
    UNION ALL SELECT 'tuition', year, true, tuitionfee_in FROM loaded
)
SELECT table_name, year, count(*) FILTER (NOT is_added) AS stored_rows,
    count(*) FILTER (is_added) AS added_rows, count(*) AS distinct_ids, sum(measure) AS measure_sum
FROM final
GROUP BY table_name, year
