SELECT * EXCLUDE (received_at) FROM ${avro_pings}
