WITH live AS (
    SELECT segment_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, hour(event_time) AS hour_of_day,
        count(*) AS pings, avg(speed) AS live_speed
    FROM ${matched_pings}
    WHERE speed > 0 AND speed < 150
    GROUP BY ALL
),
usual AS (
    SELECT segment_id, hour(window_start) AS hour_of_day, sum(speed * vehicle_count) / sum(vehicle_count) AS usual_speed
    FROM ${measured_windows}
    WHERE window_start < '2024-12-31'
    GROUP BY ALL
)
SELECT * EXCLUDE (hour_of_day), if(usual_speed > 0, live_speed / usual_speed, NULL) AS speed_ratio
FROM live LEFT JOIN usual USING (segment_id, hour_of_day)
