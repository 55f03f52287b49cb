SELECT *, count(*) OVER (PARTITION BY segment_id, window_start) AS revisions
FROM status_history
QUALIFY row_number() OVER (
    PARTITION BY segment_id, window_start
    ORDER BY processing_time DESC, vehicle_count DESC, avg_speed DESC, window_end DESC, status DESC
) = 1
