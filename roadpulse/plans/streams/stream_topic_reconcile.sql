WITH usable AS MATERIALIZED (SELECT * FROM ${topic_pings} WHERE fault IS NULL AND vehicle_id <> '')
SELECT j.vehicle_id, j.event_time, j.msg_partition AS json_partition, j.msg_offset AS json_offset,
    a.msg_partition AS avro_partition, a.msg_offset AS avro_offset,
    j.latitude = a.latitude AND j.longitude = a.longitude AND j.speed = a.speed AS same_reading
FROM usable AS j
LEFT JOIN usable AS a ON a.topic = 'avro' AND a.vehicle_id = j.vehicle_id AND a.event_time = j.event_time
    AND abs(epoch_us(a.received_at) - epoch_us(j.received_at)) <= 120000000
WHERE j.topic = 'json'
