SELECT (year(window_start) * 100 + month(window_start))::INTEGER AS yyyymm, * EXCLUDE (processing_time)
FROM (SELECT * FROM ${storable_updates} UNION ALL BY NAME SELECT * FROM status_history)
