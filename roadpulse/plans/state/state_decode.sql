WITH readable AS MATERIALIZED (
    SELECT * FROM state_entries WHERE starts_with(state_key, 'segment:') AND json_valid(state_value)
)
SELECT substr(state_key, 9) AS segment_id, try_cast((state_value -> 'avg_speed')::VARCHAR AS DOUBLE) AS avg_speed,
    try_cast(regexp_extract((state_value -> 'vehicle_count')::VARCHAR, '^-?\d+$') AS INTEGER) AS vehicle_count,
    state_value ->> 'status' AS status, ${iso_instant} AS window_end, * EXCLUDE (state_key, state_value, iso_text)
FROM (SELECT *, state_value ->> 'window_end' AS iso_text FROM readable)
