SELECT segment_id, avg_speed, vehicle_count, status,
    if(epoch_id IS NULL, window_end, date_trunc('second', window_end)) AS window_end, epoch_id AS last_epoch_id
FROM ${state_versions}
QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY window_end DESC, epoch_id DESC) = 1
