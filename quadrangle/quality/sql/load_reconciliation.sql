WITH s AS (
    SELECT opeid, year, count(*) AS n, coalesce(sum(tuitionfee_in), 0) AS total
    FROM tuition
    WHERE opeid IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
), e AS (
    SELECT opeid, year, count(*) AS n, sum(tuitionfee_in) AS total
    FROM typed_scorecard
    WHERE opeid IS NOT NULL AND year IS NOT NULL AND NOT list_contains(unreadable, 'tuitionfee_in')
    GROUP BY ALL
)
SELECT opeid, year, coalesce(s.n, 0) AS stored_rows, coalesce(e.n, 0) AS extract_rows,
    coalesce(s.total, 0)::BIGINT AS stored_sum, coalesce(e.total, 0)::BIGINT AS extract_sum,
    CASE
        WHEN e.n IS NULL THEN 'only_stored'
        WHEN s.n IS NULL THEN 'only_extract'
        WHEN s.n = e.n AND s.total = e.total THEN 'same'
        ELSE 'differs'
    END AS status
FROM s FULL JOIN e USING (opeid, year)
WHERE year IN (SELECT year FROM s INTERSECT SELECT year FROM e)
