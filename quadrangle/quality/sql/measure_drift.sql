-- Per file year and measure, the largest gap between the incoming and the stored distribution.
WITH figures AS (
    SELECT true AS is_incoming, * FROM typed_scorecard WHERE opeid IS NOT NULL
    UNION ALL BY NAME SELECT false AS is_incoming, * FROM loan
    UNION ALL BY NAME SELECT false AS is_incoming, * FROM graduation
    UNION ALL BY NAME SELECT false AS is_incoming, * FROM faculty
    UNION ALL BY NAME SELECT false AS is_incoming, * FROM admission
    UNION ALL BY NAME SELECT false AS is_incoming, * FROM tuition
), reported AS (
    SELECT * FROM (
        UNPIVOT (
            SELECT is_incoming, year, CAST(COLUMNS([
                'cdr2', 'cdr3', 'dbrr5_fed_ug_rt', 'ugnonds', 'grads', 'md_earn_wne_4yr',
                'avgfacsal', 'adm_rate', 'satvrmid', 'satmtmid', 'satwrmid', 'actcmmid',
                'tuitionfee_in', 'tuitionfee_out', 'tuitionfee_prog', 'tuitfte', 'costt4_a',
                'costt4_p'
            ]) AS DOUBLE)
            FROM figures
        ) ON COLUMNS(* EXCLUDE (is_incoming, year)) INTO NAME measure VALUE value
    ) WHERE year IS NOT NULL AND value > 0
), samples AS (
    SELECT is_incoming, year, measure, count(*) AS n, avg(value) AS mean FROM reported GROUP BY ALL
), compared AS (
    SELECT i.year, measure, s.year AS baseline_year, i.n AS incoming_count,
        i.mean AS incoming_mean, coalesce(s.n, 0) AS stored_count, s.mean AS stored_mean
    FROM (SELECT * FROM samples WHERE is_incoming) i
    LEFT JOIN (SELECT * FROM samples WHERE NOT is_incoming) s USING (measure)
    QUALIFY row_number() OVER (
        PARTITION BY i.year, measure ORDER BY abs(CAST(s.year AS BIGINT) - i.year), s.year
    ) = 1
), gaps AS (
    SELECT c.year, c.measure, abs(
        sum(if(is_incoming, 1, 0)) OVER up_to / incoming_count
        - sum(if(is_incoming, 0, 1)) OVER up_to / stored_count
    ) AS gap
    FROM compared c JOIN reported r
        ON r.measure = c.measure AND r.year = if(is_incoming, c.year, baseline_year)
    WHERE baseline_year IS NOT NULL
    WINDOW up_to AS (PARTITION BY c.year, c.measure ORDER BY value)
)
SELECT compared.*, max(gap) AS distance
FROM compared LEFT JOIN gaps USING (year, measure)
GROUP BY ALL
