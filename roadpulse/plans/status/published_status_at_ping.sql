WITH published AS (
    SELECT * REPLACE (processing_time::TIMESTAMP AS processing_time) FROM status_history
    QUALIFY row_number() OVER (
        PARTITION BY segment_id, processing_time
            ORDER BY window_end DESC, vehicle_count DESC, avg_speed DESC, status DESC
    ) = 1
)
SELECT vehicle_id, event_time, speed, ping.segment_id, status AS published_status, avg_speed AS published_speed,
    epoch(event_time - processing_time) AS age_seconds
FROM ${matched_pings} AS ping
ASOF LEFT JOIN published ON ping.segment_id = published.segment_id AND event_time >= processing_time
