SELECT (['US Service Schools', 'New England', 'Mid East', 'Great Lakes', 'Plains', 'Southeast',
        'Southwest', 'Rocky Mountains', 'Far West', 'Outlying Areas'])[i.region + 1] AS region,
    count(*) AS number_of_institutions
FROM tuition t
JOIN institution i USING (opeid)
WHERE t.year = 2019 AND i.region IS NOT NULL
GROUP BY i.region
ORDER BY i.region
