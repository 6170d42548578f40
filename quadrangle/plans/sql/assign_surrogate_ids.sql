SELECT row_id, opeid, year,
    (SELECT coalesce(max(t.tuition_id), 0) FROM tuition t)
        + row_number() OVER (ORDER BY row_id) AS tuition_id
FROM typed_scorecard
WHERE year IS NOT NULL AND opeid IS NOT NULL
