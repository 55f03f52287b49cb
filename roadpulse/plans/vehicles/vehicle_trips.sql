SELECT vehicle_id, trip_no, min(event_time) AS trip_start, max(event_time) AS trip_end, count(*) AS points,
    count(*) FILTER (is_jump AND NOT starts_trip) AS jumps,
    coalesce(sum(step_km) FILTER (NOT is_jump AND NOT starts_trip), 0) AS distance_km, avg(speed) AS avg_speed
FROM ${trip_points}
GROUP BY ALL
