SELECT epoch_id, segment_id,
    coalesce(lag(status) OVER (PARTITION BY segment_id ORDER BY epoch_id NULLS FIRST), 'unknown') AS old_status,
    status AS new_status, window_end
FROM ${state_versions}
QUALIFY epoch_id IS NOT NULL AND old_status <> new_status
