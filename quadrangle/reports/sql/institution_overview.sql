SELECT i.*, t.year, t.tuitionfee_in, t.tuitionfee_out, a.adm_rate, g.ugnonds, g.grads
FROM institution i
JOIN tuition t ON t.opeid = i.opeid AND t.year = 2019
LEFT JOIN admission a ON a.opeid = t.opeid AND a.year = t.year
LEFT JOIN graduation g ON g.opeid = t.opeid AND g.year = t.year
WHERE i.opeid IN (SELECT * FROM range(9000100, 9001001, 100))
