WITH newest AS (
    SELECT * FROM status_history
    WHERE processing_time <= '2024-12-31 18:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY segment_id
        ORDER BY window_end DESC, processing_time DESC, vehicle_count DESC, avg_speed DESC, status DESC
    ) = 1
)
SELECT 'segment:' || segment_id AS state_key, replace(to_json(fields), 'Infinity,', '1e999,') AS state_value, fields.*
FROM (
    SELECT segment_id, {
        'avg_speed': if(isnan(avg_speed), NULL, round_even(avg_speed::DOUBLE * 100, 0) / 100),
        'vehicle_count': vehicle_count,
        'status': coalesce(nullif(status, ''), 'unknown'),
        'window_end': strftime(window_end, '%Y-%m-%dT%H:%M:%S')
    } AS fields
    FROM newest
)
