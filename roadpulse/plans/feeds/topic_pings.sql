-- The decodable messages of both topics, with the fault that keeps each from being a clean ping.
SELECT * REPLACE (${narrowed_speed} AS speed), ${iso_instant} AS event_time, CASE
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN latitude IS NULL OR longitude IS NULL OR speed IS NULL THEN 'missing_field'
END AS fault
FROM (
    SELECT 'avro' AS topic, *, timestamp_text AS iso_text FROM ${avro_pings}
    UNION ALL
    SELECT 'json', *, timestamp_text FROM ${json_pings}
)
