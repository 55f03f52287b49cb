SELECT radius_m, count(*) FILTER (inside) AS matched, count(event_time) FILTER (inside IS NOT TRUE) AS unmatched,
    count(*) FILTER (inside AND nullif(segment_id_actual, '') = nearest_id) AS correct,
    count(*) FILTER (inside AND nullif(segment_id_actual, '') <> nearest_id) AS wrong
FROM (
    SELECT *, nearest_km < radius_m / 1000 AS inside
    FROM unnest([100, 250, 500, 1000, 2000]) AS radii (radius_m) LEFT JOIN ${nearest_roads} ON true
)
GROUP BY ALL
