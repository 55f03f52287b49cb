WITH points AS (
    SELECT vehicle_id, event_time, latitude, longitude, speed
    FROM ${clean_pings}
    WHERE vehicle_id <> '' AND ${on_globe} AND isfinite(speed)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY latitude, longitude, speed) = 1
)
SELECT * EXCLUDE (lat, lon), ${great_circle_km} AS step_km,
    coalesce(step_km / gap_seconds * 3600 >= 150, false) AS is_jump
FROM (
    SELECT *, epoch(event_time - lag(event_time) OVER along) AS gap_seconds, lag(latitude) OVER along AS lat,
        lag(longitude) OVER along AS lon
    FROM points
    WINDOW along AS (PARTITION BY vehicle_id ORDER BY event_time)
)
