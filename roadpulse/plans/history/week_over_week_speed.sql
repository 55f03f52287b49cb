WITH weeks AS (
    SELECT segment_id, date_trunc('week', window_start)::DATE AS week_start, count(*) AS windows,
        sum(speed * vehicle_count) / sum(vehicle_count) AS avg_speed
    FROM ${measured_windows}
    GROUP BY ALL
)
SELECT weeks.*, earlier.avg_speed AS previous_speed,
    if(previous_speed > 0, weeks.avg_speed / previous_speed, NULL) AS speed_ratio
FROM weeks
LEFT JOIN weeks AS earlier ON weeks.segment_id = earlier.segment_id AND weeks.week_start = earlier.week_start + 7
