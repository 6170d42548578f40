-- The opeid and year of every row of the five fact tables.
SELECT 'loan' AS table_name, opeid, year FROM loan
UNION ALL SELECT 'graduation', opeid, year FROM graduation
UNION ALL SELECT 'faculty', opeid, year FROM faculty
UNION ALL SELECT 'admission', opeid, year FROM admission
UNION ALL SELECT 'tuition', opeid, year FROM tuition
