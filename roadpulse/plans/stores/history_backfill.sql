SELECT * EXCLUDE (processing_time), 'kept' AS origin
FROM status_history
WHERE window_start < '2024-12-31 12:00:00' OR window_start >= '2025-01-01 12:00:00'
UNION ALL
SELECT * REPLACE (coalesce(status, '') AS status), 'backfill'
FROM ${segment_window_status}
WHERE window_start >= '2024-12-31 12:00:00' AND window_start < '2025-01-01 12:00:00'
