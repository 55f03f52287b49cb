WITH votes AS (
    SELECT segment_id, date_trunc('minute', event_time) AS window_start, vehicle_id,
        first(speed ORDER BY event_time DESC, speed) AS vote, count(*) AS sent
    FROM ${matched_pings}
    WHERE vehicle_id <> '' AND isfinite(speed)
    GROUP BY ALL
)
SELECT * RENAME (mean AS avg_speed), ${status_of_mean} AS status
FROM (
    SELECT segment_id, window_start, count(*) AS vehicles, sum(sent)::BIGINT AS pings, avg(vote) AS mean
    FROM votes
    GROUP BY ALL
)
