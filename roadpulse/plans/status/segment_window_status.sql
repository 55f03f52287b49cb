SELECT segment_id, window_start, window_end, mean::FLOAT AS avg_speed, vehicle_count, ${status_of_mean} AS status
FROM (
    SELECT segment_id, window_start, window_end, avg(speed) AS mean, count(*)::INTEGER AS vehicle_count
    FROM ${pings_in_windows}
    GROUP BY ALL
)
