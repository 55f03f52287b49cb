WITH marked AS (
    SELECT *, epoch(event_time - lag(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time)) > 300 AS after_gap
    FROM ${clean_pings}
    WHERE vehicle_id <> ''
)
SELECT vehicle_id, min(event_time) AS session_start, max(event_time) AS last_ping, count(*) AS pings,
    avg(speed) FILTER (isfinite(speed)) AS avg_speed
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS spell FROM marked)
GROUP BY vehicle_id, spell
