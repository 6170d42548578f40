SELECT (['Public', 'Private Nonprofit', 'Private For-Profit'])[i.control] AS control,
    count(*) AS number_of_institutions
FROM tuition t
JOIN institution i USING (opeid)
WHERE t.year = 2019 AND i.control IS NOT NULL
GROUP BY i.control
ORDER BY i.control
