SELECT year, column_name, count(*) AS records,
    count(*) FILTER (cell = 'PrivacySuppressed') AS suppressed,
    count(*) FILTER (is_sentinel) AS sentinel,
    count(*) FILTER (is_missing) - suppressed - sentinel AS other_missing,
    count(*) FILTER (NOT is_missing AND rule IS NOT NULL) AS invalid,
    count(*) FILTER (NOT is_missing AND rule IS NULL) AS usable
FROM extract_cells
WHERE source = 'scorecard'
GROUP BY year, column_name
