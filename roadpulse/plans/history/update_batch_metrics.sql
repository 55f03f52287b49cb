SELECT epoch_id, count(*) AS row_count, count(*) - count(DISTINCT status_updates) AS replayed_rows,
    count(DISTINCT segment_id) AS segments_updated, min(window_start) AS first_window_start,
    max(window_end) AS last_window_end
FROM status_updates
GROUP BY ALL
