SELECT instnm AS institution_name, adm_rate, satvrmid, year, ugnonds, grads
FROM admission
JOIN graduation USING (opeid, year)
LEFT JOIN institution USING (opeid)
WHERE adm_rate < 1 AND grads > 0 AND ugnonds > 0
ORDER BY adm_rate DESC
