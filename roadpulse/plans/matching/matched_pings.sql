SELECT * FROM ${pings_with_roads} WHERE distance_km IS NOT NULL
