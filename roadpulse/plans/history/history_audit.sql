SELECT segment_id, (year(window_start) * 100 + month(window_start))::INTEGER AS yyyymm, listed, count(*) AS row_count,
    count(DISTINCT window_start) AS windows,
    count(*) - count(DISTINCT (window_start, window_end, avg_speed, vehicle_count, status)) AS replayed_rows,
    count(*) FILTER (epoch_us(window_start) % 30000000 <> 0 OR epoch(window_end - window_start) <> 60) AS bad_windows,
    count(*) FILTER (isnan(avg_speed)) AS nan_speeds,
    count(*) FILTER (status <> coalesce(${status_of_mean}, '')) AS wrong_status
FROM (SELECT *, avg_speed AS mean, segment_id IN (SELECT segment_id FROM road_segments) AS listed FROM status_history)
GROUP BY ALL
