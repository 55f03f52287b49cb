WITH pings AS (
    SELECT DISTINCT ON (vehicle_id, event_time, latitude, longitude, speed) * EXCLUDE (event_time, iso_text)
    FROM ${topic_pings}
    WHERE topic = 'avro'
)
SELECT * FROM ${segment_window_status}
