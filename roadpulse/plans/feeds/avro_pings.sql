WITH framed AS (SELECT *, substr(hex(msg_value), 11) AS rest FROM avro_messages WHERE hex(msg_value) LIKE '00%'),
with_vehicle AS (SELECT * EXCLUDE (rest), vehicle.rest AS rest FROM (SELECT *, ${avro_string} AS vehicle FROM framed)),
with_time AS (
    SELECT * EXCLUDE (rest), substr(stamp.rest, 49) AS rest FROM (SELECT *, ${avro_string} AS stamp FROM with_vehicle)
),
whole AS MATERIALIZED (SELECT * FROM (SELECT *, ${avro_string} AS road FROM with_time) WHERE road IS NOT NULL)
SELECT msg_partition, msg_offset, decode(unhex(vehicle.text)) AS vehicle_id,
    decode(unhex(stamp.text)) AS timestamp_text,
    numbers[1] AS latitude, numbers[2] AS longitude, numbers[3] AS speed, decode(unhex(road.text)) AS segment_id_actual,
    received_at
FROM (
    SELECT *, [
        unhex(array_to_string([substr(stamp.rest, 16 * n + 15 - 2 * i, 2) FOR i IN range(8)], ''))::BIT::DOUBLE
        FOR n IN range(3)
    ] AS numbers
    FROM whole
)
