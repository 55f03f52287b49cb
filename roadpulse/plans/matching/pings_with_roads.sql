SELECT *, if(nearest_km < 1, nearest_id, 'unknown') AS segment_id, if(nearest_km < 1, nearest_km, NULL) AS distance_km
FROM ${nearest_roads}
