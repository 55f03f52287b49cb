SELECT segment_id, window_start, window_end, avg_speed, vehicle_count, status, CASE
    WHEN epoch_id IS NULL THEN 'kept'
    WHEN count(revisions) OVER (PARTITION BY segment_id, window_start) > 0 THEN 'updated'
    ELSE 'inserted'
END AS action
FROM (SELECT * FROM ${storable_updates} UNION ALL BY NAME SELECT * FROM ${history_compact})
QUALIFY row_number() OVER (
    PARTITION BY segment_id, window_start
    ORDER BY epoch_id DESC, vehicle_count DESC, avg_speed DESC, window_end DESC, status DESC
) = 1
