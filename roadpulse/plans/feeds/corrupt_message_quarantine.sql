SELECT topic, msg_partition, msg_offset, CASE
    WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
    WHEN decoded.topic IS NULL THEN 'undecodable'
    ELSE fault
END AS reason, lower(hex(msg_value)) AS value_hex
FROM ${topic_messages} LEFT JOIN ${topic_pings} AS decoded USING (topic, msg_partition, msg_offset)
WHERE reason IS NOT NULL
