SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(topic) AS landed_pings,
    (SELECT least(count(*), greatest(10000, (count(*) + 9) // 10)) FROM avro_messages) AS largest_batch
FROM avro_messages
LEFT JOIN (SELECT * FROM ${topic_pings} WHERE topic = 'avro' AND fault IS NULL) USING (msg_partition, msg_offset)
GROUP BY msg_partition
