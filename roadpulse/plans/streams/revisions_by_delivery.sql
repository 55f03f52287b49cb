WITH added AS (
    SELECT delivery, segment_id, window_start, window_end, sum(speed) AS speed_sum, count(*) AS counted
    FROM ${judged_by_watermark}
    WHERE NOT is_lost
    GROUP BY ALL
)
SELECT delivery, segment_id, window_start, window_end, mean::FLOAT AS avg_speed, vehicle_count,
    ${status_of_mean} AS status
FROM (
    SELECT *, (sum(counted) OVER so_far)::INTEGER AS vehicle_count, sum(speed_sum) OVER so_far / vehicle_count AS mean
    FROM added
    WINDOW so_far AS (PARTITION BY segment_id, window_start ORDER BY delivery)
)
