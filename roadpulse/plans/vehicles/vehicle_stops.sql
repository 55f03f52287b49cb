WITH numbered AS (
    SELECT *, count(*) FILTER (starts_trip OR speed < 0 OR speed >= 3)
        OVER (PARTITION BY vehicle_id ORDER BY event_time)
        AS run
    FROM ${trip_points_with_roads}
)
SELECT vehicle_id, min(event_time) AS stop_start, max(event_time) AS stop_end,
    epoch(stop_end - stop_start) AS stop_seconds, count(*) AS points, arg_min(segment_id, event_time) AS segment_id
FROM numbered
WHERE speed >= 0 AND speed < 3
GROUP BY vehicle_id, run
HAVING stop_seconds >= 60
