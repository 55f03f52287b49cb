SELECT vehicle_id, event_time, speed, segment_id, segment_name, district, lat AS segment_lat, lon AS segment_lon
FROM ${matched_pings} JOIN road_segments USING (segment_id)
