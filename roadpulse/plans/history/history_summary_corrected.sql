SELECT date_trunc('hour', window_start) AS agg_time, segment_id, status,
    round_even(sum(avg_speed::DOUBLE * vehicle_count) / nullif(sum(vehicle_count), 0) * 100, 0) / 100 AS avg_speed_agg,
    sum(vehicle_count)::BIGINT AS total_vehicles
FROM ${history_compact}
WHERE window_start >= '2024-09-01' AND window_end <= '2025-01-01'
GROUP BY ALL
