SELECT topic, msg_partition, lag(msg_offset) OVER along + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS lost, lag(received_at) OVER along AS received_before, received_at AS received_after
FROM ${topic_messages}
WINDOW along AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY lost > 0
