SELECT *, (tuition_rows::HUGEINT * greatest(loan_rows, 1))::DECIMAL(38, 0) AS trend_pairs,
    (tuition_rows::HUGEINT * greatest(admission_rows, 1) * greatest(graduation_rows, 1))
        ::DECIMAL(38, 0) AS overview_rows
FROM (
    SELECT opeid, year,
        count(*) FILTER (table_name = 'loan') AS loan_rows,
        count(*) FILTER (table_name = 'graduation') AS graduation_rows,
        count(*) FILTER (table_name = 'faculty') AS faculty_rows,
        count(*) FILTER (table_name = 'admission') AS admission_rows,
        count(*) FILTER (table_name = 'tuition') AS tuition_rows
    FROM fact_keys
    WHERE opeid IS NOT NULL AND year IS NOT NULL
    GROUP BY opeid, year
)
WHERE greatest(loan_rows, graduation_rows, faculty_rows, admission_rows, tuition_rows) > 1
