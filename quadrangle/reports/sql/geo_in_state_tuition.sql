SELECT instnm, control, region, i.latitude::DOUBLE AS latitude, i.longitud::DOUBLE AS longitude,
    tuitionfee_in, costt4_a, year
FROM tuition
JOIN institution i USING (opeid)
WHERE year = 2019 AND i.latitude IS NOT NULL AND i.longitud IS NOT NULL
