SELECT vehicle_id, event_time, latitude, longitude, speed, segment_id
FROM ${pings_with_roads}
WHERE vehicle_id <> '' AND ${on_globe}
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id ORDER BY event_time DESC, received_at DESC, latitude DESC, longitude DESC, speed DESC
) = 1
