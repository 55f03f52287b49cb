WITH delivered AS (SELECT *, time_bucket(INTERVAL 6 HOUR, received_at) AS delivery FROM ${pings_in_windows})
SELECT delivery AS delivery_start, watermark, vehicle_id, event_time, speed, segment_id,
    if(window_end + INTERVAL 30 SECOND <= watermark, 2, 1) AS windows_lost
FROM ${judged_by_watermark}
WHERE is_lost AND back = 30
