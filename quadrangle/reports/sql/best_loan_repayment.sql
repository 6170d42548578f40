SELECT i.instnm AS institution_name, avg(l.dbrr5_fed_ug_rt) AS avg_loan_repayment_rate,
    'Best Performing' AS performance_category
FROM tuition t
JOIN loan l ON l.opeid = t.opeid AND l.dbrr5_fed_ug_rt > 0
LEFT JOIN institution i ON i.opeid = t.opeid
WHERE t.year = 2019
GROUP BY i.instnm
ORDER BY round(avg_loan_repayment_rate, 12) DESC, i.instnm NULLS LAST
LIMIT 5
