SELECT * FROM ${segment_window_status}
WHERE window_end <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM ${matched_pings})
