WITH RECURSIVE yearly AS (
    SELECT * FROM typed_scorecard
    WHERE year IS NOT NULL AND unitid > 0 AND opeid > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY unitid, year)
), moves AS (
    SELECT former, last(opeid ORDER BY year, row_id) AS next_opeid
    FROM (SELECT *, lag(opeid) OVER (PARTITION BY unitid ORDER BY year) AS former FROM yearly)
    WHERE former <> opeid
    GROUP BY former
), trails (former, visited, reached) AS (
    SELECT former, [former], next_opeid FROM moves
    UNION ALL
    SELECT t.former, list_append(t.visited, t.reached), m.next_opeid
    FROM trails t
    JOIN moves m ON m.former = t.reached
    WHERE NOT list_contains(t.visited, t.reached)
)
SELECT former AS opeid, next_opeid, reached AS final_opeid, len(visited)::INT AS hops,
    reached IS NULL AS loops
FROM moves
LEFT JOIN (SELECT * FROM trails WHERE reached NOT IN (SELECT former FROM moves)) USING (former)
