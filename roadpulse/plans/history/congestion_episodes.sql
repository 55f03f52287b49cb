WITH marked AS (
    SELECT *, window_start > max(window_end) OVER (
        PARTITION BY segment_id ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_gap
    FROM ${history_compact}
    WHERE status = 'congested' AND window_end > window_start
)
SELECT segment_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
    epoch(episode_end - episode_start) AS duration_seconds, count(*) AS windows,
    min(avg_speed) FILTER (isfinite(avg_speed)) AS min_speed
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY segment_id ORDER BY window_start) AS episode FROM marked)
GROUP BY segment_id, episode
