SELECT *, coalesce(gap_seconds > 300, true) AS starts_trip,
    (count(*) FILTER (coalesce(gap_seconds > 300, true)) OVER (PARTITION BY vehicle_id ORDER BY event_time))::INTEGER
        AS trip_no
FROM ${vehicle_tracks}
