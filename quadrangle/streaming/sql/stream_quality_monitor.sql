SELECT landed_day, count(*) AS records,
    count(*) FILTER (class = 1) AS no_year,
    count(*) FILTER (class = 2) AS no_opeid,
    count(*) FILTER (class = 3) AS invalid,
    count(*) FILTER (class = 4) AS unknown_opeid,
    count(*) FILTER (class = 5) AS loadable
FROM (
    SELECT make_timestamp(epoch_us(landed_at))::DATE AS landed_day,
        CASE WHEN year IS NULL THEN 1 WHEN list_contains(missing, 'opeid') THEN 2
            WHEN invalid <> [] THEN 3 WHEN i.opeid IS NULL THEN 4 ELSE 5 END AS class
    FROM typed_scorecard s
    LEFT JOIN institution i ON i.opeid = s.opeid
)
GROUP BY landed_day
