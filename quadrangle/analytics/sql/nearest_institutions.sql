WITH places AS (
    SELECT unitid, radians(latitude::DOUBLE) AS lat, radians(longitud::DOUBLE) AS lon, figure
    FROM institution
    JOIN yearly_figures USING (opeid)
    WHERE measure = 'tuitionfee_in' AND year = 2019 AND abs(latitude) <= 90 AND abs(longitud) <= 180
), pairs AS (
    SELECT a.unitid, b.unitid AS neighbor_unitid, b.figure / a.figure AS price_ratio,
        2 * 6371 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
            + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km
    FROM places a
    JOIN places b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01 AND a.unitid <> b.unitid
)
SELECT unitid,
    (row_number() OVER (PARTITION BY unitid ORDER BY round(distance_km, 9), neighbor_unitid))::INT
        AS place,
    neighbor_unitid, distance_km, price_ratio
FROM pairs
WHERE distance_km <= 50
QUALIFY place <= 5
