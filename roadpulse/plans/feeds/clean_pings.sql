SELECT vehicle_id, ${iso_instant} AS event_time, latitude, longitude, ${narrowed_speed} AS speed, segment_id_actual,
    received_at
FROM (SELECT *, timestamp_text AS iso_text FROM pings)
WHERE event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND speed IS NOT NULL
