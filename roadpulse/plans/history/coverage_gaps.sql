WITH gaps AS (
    SELECT *, epoch(lead(window_start) OVER (PARTITION BY segment_id ORDER BY window_start) - window_start) AS gap
    FROM (SELECT DISTINCT segment_id, window_start FROM status_history)
)
SELECT segment_id, count(window_start) AS windows, min(window_start) AS first_window, max(window_start) AS last_window,
    max(gap) AS longest_gap_seconds,
    first(window_start ORDER BY gap DESC, window_start) FILTER (gap IS NOT NULL) AS longest_gap_start,
    count(*) FILTER (gap > 86400) AS gaps_over_day
FROM road_segments LEFT JOIN gaps USING (segment_id)
GROUP BY ALL
