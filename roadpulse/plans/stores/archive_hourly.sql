SELECT DISTINCT if(window_start IS NULL, 'quarantine', 'archive') AS destination, year(window_start)::INTEGER AS year,
    month(window_start)::INTEGER AS month, day(window_start)::INTEGER AS day, hour(window_start)::INTEGER AS hour, *
FROM status_updates
