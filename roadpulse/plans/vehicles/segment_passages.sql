WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time)
        - row_number() OVER (PARTITION BY vehicle_id, segment_id ORDER BY event_time) AS run
    FROM ${trip_points_with_roads}
    WHERE distance_km IS NOT NULL
),
runs AS (
    SELECT vehicle_id, trip_no, segment_id, min(event_time) AS entered_at, max(event_time) AS last_seen_at,
        count(*) AS points
    FROM numbered
    GROUP BY vehicle_id, trip_no, segment_id, run
)
SELECT *, lead(segment_id) OVER trip AS next_segment_id,
    epoch(lead(entered_at) OVER trip - entered_at) AS travel_seconds
FROM runs
WINDOW trip AS (PARTITION BY vehicle_id, trip_no ORDER BY entered_at)
