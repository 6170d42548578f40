SELECT measure, year, count(*) AS row_count, count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = 0) AS zero_count, avg(value) AS mean_with_zeros,
    avg(value) FILTER (value <> 0) AS mean_without_zeros
FROM (
    SELECT year, measure, value FROM graduation
    UNPIVOT INCLUDE NULLS (value FOR measure IN (ugnonds, grads, md_earn_wne_4yr))
    UNION ALL
    SELECT year, 'avgfacsal', avgfacsal FROM faculty
    UNION ALL
    SELECT year, measure, value FROM admission
    UNPIVOT INCLUDE NULLS (value FOR measure IN (satvrmid, satmtmid, satwrmid, actcmmid))
    UNION ALL
    SELECT year, measure, value FROM tuition
    UNPIVOT INCLUDE NULLS (value FOR measure IN (
        tuitionfee_in, tuitionfee_out, tuitionfee_prog, tuitfte, costt4_a, costt4_p))
)
GROUP BY measure, year
