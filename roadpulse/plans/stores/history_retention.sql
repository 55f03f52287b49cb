SELECT * FROM status_history WHERE window_start::DATE + INTERVAL 3 MONTH > DATE '2025-01-15'
