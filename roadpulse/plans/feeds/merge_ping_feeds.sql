SELECT vehicle_id, event_time, latitude, longitude, speed, count(*) FILTER (topic = 'avro') AS avro_copies,
    count(*) FILTER (topic = 'json') AS json_copies, count(*) FILTER (topic IS NULL) AS table_copies
FROM (SELECT * FROM ${topic_pings} WHERE fault IS NULL UNION ALL BY NAME SELECT * FROM ${clean_pings})
GROUP BY ALL
