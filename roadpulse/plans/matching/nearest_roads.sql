-- Every clean ping with its nearest road under 5 km away, found by trying them all.
WITH cleaned AS MATERIALIZED ${clean_pings},
nearest AS (
    SELECT latitude, longitude, arg_min(segment_id, (km, ord)) AS nearest_id, min(km) AS nearest_km
    FROM (SELECT *, ${great_circle_km} AS km FROM (SELECT DISTINCT latitude, longitude FROM cleaned), road_segments)
    WHERE km < 5
    GROUP BY ALL
)
SELECT * FROM cleaned LEFT JOIN nearest USING (latitude, longitude)
