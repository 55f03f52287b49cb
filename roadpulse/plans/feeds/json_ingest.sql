SELECT * EXCLUDE (received_at) FROM ${json_pings}
