WITH state_entries AS (SELECT * FROM state_polls),
states AS MATERIALIZED ${state_decode},
changed AS (
    SELECT polled_at, list((segment_id, avg_speed, vehicle_count, status, window_end) ORDER BY segment_id) AS contents
    FROM states
    GROUP BY polled_at
    QUALIFY contents IS DISTINCT FROM lag(contents) OVER (ORDER BY polled_at)
)
SELECT (dense_rank() OVER (ORDER BY polled_at))::INTEGER AS message_no, polled_at, 'traffic_update' AS message_type,
    states.* EXCLUDE (polled_at)
FROM changed JOIN states USING (polled_at)
