SELECT 'avro' AS topic, * FROM avro_messages UNION ALL SELECT 'json', * FROM json_messages
