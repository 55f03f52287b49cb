WITH series AS (
    SELECT segment_id, window_start, speed, lead(speed) OVER along AS next_speed,
        epoch(lead(window_start) OVER along - window_start) AS gap
    FROM ${measured_windows}
    WHERE epoch_us(window_start) % 30000000 = 0
    WINDOW along AS (PARTITION BY segment_id ORDER BY window_start)
)
SELECT segment_id, window_start, speed AS avg_speed, false AS filled FROM series
UNION ALL
SELECT segment_id, window_start + to_seconds(ahead), speed + (next_speed - speed) * ahead / gap, true
FROM series JOIN range(30, 300, 30) AS steps (ahead) ON ahead < gap AND gap <= 300
