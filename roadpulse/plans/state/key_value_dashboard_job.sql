SELECT epoch_id, segment_id, shown AS status, ${status_colour} AS colour, avg_speed,
    coalesce(vehicle_count::VARCHAR, 'N/A') AS count_text, window_end
FROM (
    SELECT reading.epoch_id, road.segment_id, coalesce(nullif(status, ''), 'unknown') AS shown, avg_speed,
        vehicle_count, if(version.epoch_id IS NULL, window_end, date_trunc('second', window_end)) AS window_end
    FROM (SELECT DISTINCT epoch_id FROM status_updates) AS reading
    CROSS JOIN road_segments AS road
    LEFT JOIN ${state_versions} AS version
        ON version.segment_id = road.segment_id AND coalesce(version.epoch_id <= reading.epoch_id, true)
    QUALIFY row_number() OVER (PARTITION BY reading.epoch_id, road.segment_id ORDER BY version.epoch_id DESC) = 1
)
