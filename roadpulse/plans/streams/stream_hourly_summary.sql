SELECT date_trunc('hour', window_start) AS agg_time, segment_id, status, count(*) AS windows,
    avg(avg_speed) AS avg_speed_agg, sum(vehicle_count)::BIGINT AS total_vehicles
FROM ${history_compact}
GROUP BY ALL
