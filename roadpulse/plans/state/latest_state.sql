SELECT segment_id, if(isnan(avg_speed), NULL, round_even(avg_speed::DOUBLE * 100, 0) / 100) AS avg_speed, vehicle_count,
    coalesce(status, 'unknown') AS status, window_end
FROM ${segment_window_status}
QUALIFY window_end = max(window_end) OVER (PARTITION BY segment_id)
