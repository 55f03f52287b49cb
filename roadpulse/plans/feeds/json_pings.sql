WITH texts AS (SELECT *, try(decode(msg_value)) AS body FROM json_messages),
objects AS MATERIALIZED (SELECT * FROM texts WHERE json_valid(body) AND regexp_matches(body, '^\s*\{'))
SELECT msg_partition, msg_offset, body ->> 'vehicle_id' AS vehicle_id, body ->> 'timestamp' AS timestamp_text,
    try_cast(body ->> 'latitude' AS DOUBLE) AS latitude, try_cast(body ->> 'longitude' AS DOUBLE) AS longitude,
    try_cast(body ->> 'speed' AS DOUBLE) AS speed, body ->> 'segment_id_actual' AS segment_id_actual, received_at
FROM objects
