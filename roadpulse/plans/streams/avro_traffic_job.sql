WITH pings AS ${avro_pings} SELECT * FROM ${segment_window_status}
