SELECT * RENAME (mean AS rolling_speed), ${status_of_mean} AS rolling_status
FROM (
    SELECT segment_id, window_start, avg_speed, count(*) OVER span AS span_windows,
        sum(speed * vehicle_count) OVER span / sum(vehicle_count) OVER span AS mean
    FROM ${measured_windows}
    WINDOW span AS (PARTITION BY segment_id ORDER BY epoch_us(window_start) RANGE 899999999 PRECEDING)
)
