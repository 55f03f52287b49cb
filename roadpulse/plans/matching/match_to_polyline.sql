WITH located AS MATERIALIZED (
    SELECT * FROM ${clean_pings} WHERE ${on_globe}
),
courses AS (
    SELECT segment_id, ord, [v FOR v IN polyline IF isfinite(v.lat) AND isfinite(v.lon)] AS drawn,
        if(len(drawn) >= 2, drawn, [{'lat': lat, 'lon': lon}, {'lat': lat, 'lon': lon}]) AS course
    FROM road_segments
),
pieces AS (
    SELECT segment_id, ord, course[i].lat AS lat1, course[i].lon AS lon1, course[i + 1].lat AS lat2,
        course[i + 1].lon AS lon2
    FROM (SELECT *, unnest(range(1, len(course))) AS i FROM courses)
),
near AS (
    SELECT latitude, longitude, segment_id, ord,
        lon1 - longitude - 360 * round((lon1 - longitude) / 360) AS east1,
        lon2 - longitude - 360 * round((lon2 - longitude) / 360) AS east2,
        6371000 * radians(east1) * cos(radians(latitude)) AS x, 6371000 * radians(lat1 - latitude) AS y,
        6371000 * radians(east2) * cos(radians(latitude)) - x AS dx, 6371000 * radians(lat2 - latitude) - y AS dy,
        if(dx = 0 AND dy = 0, 0, least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy)))) AS t,
        sqrt(pow(x + t * dx, 2) + pow(y + t * dy, 2)) AS metres
    FROM (SELECT DISTINCT latitude, longitude FROM located), pieces
    WHERE abs(east1) <= 90 AND abs(east2) <= 90 AND metres < 1000
),
best AS (
    SELECT latitude, longitude, arg_min(segment_id, ord) AS segment_id, round(min(metres))::INTEGER AS distance_m
    FROM (SELECT * FROM near QUALIFY metres <= min(metres) OVER (PARTITION BY latitude, longitude) + 0.001)
    GROUP BY ALL
)
SELECT vehicle_id, event_time, latitude, longitude, coalesce(segment_id, 'unknown') AS segment_id, distance_m
FROM located LEFT JOIN best USING (latitude, longitude)
