WITH plausible AS (
    SELECT segment_id, window_start, avg(speed) AS mean, count(*)::INTEGER AS kept
    FROM ${pings_in_windows}
    WHERE speed > 0 AND speed < 150
    GROUP BY ALL
)
SELECT segment_id, window_start, window_end, mean::FLOAT AS avg_speed, coalesce(kept, 0) AS vehicle_count,
    ${status_of_mean} AS status, whole.vehicle_count - coalesce(kept, 0) AS rejected_count,
    whole.status AS unfiltered_status
FROM ${segment_window_status} AS whole LEFT JOIN plausible USING (segment_id, window_start)
