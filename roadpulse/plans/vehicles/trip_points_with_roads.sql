SELECT * FROM ${trip_points}
JOIN (SELECT DISTINCT latitude, longitude, segment_id, distance_km FROM ${pings_with_roads}) USING (latitude, longitude)
