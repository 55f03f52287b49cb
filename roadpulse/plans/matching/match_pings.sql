SELECT vehicle_id, event_time, latitude, longitude, speed, segment_id, distance_km FROM ${pings_with_roads}
