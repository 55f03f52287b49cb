SELECT * REPLACE (coalesce(status, '') AS status)
FROM (SELECT DISTINCT * FROM status_updates)
WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND avg_speed IS NOT NULL AND vehicle_count IS NOT NULL
