SELECT * RENAME (mean AS avg_speed), ${status_of_mean} AS status
FROM (
    SELECT level, date_trunc(level, window_start) AS agg_time, segment_id, count(*) AS windows,
        sum(vehicle_count)::BIGINT AS total_vehicles, sum(speed * vehicle_count) / sum(vehicle_count) AS mean
    FROM ${measured_windows}, unnest(['hour', 'day', 'month']) AS levels (level)
    WHERE window_start = date_trunc('minute', window_start) AND window_end = window_start + INTERVAL 60 SECOND
    GROUP BY ALL
)
