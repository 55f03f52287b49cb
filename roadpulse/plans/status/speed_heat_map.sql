SELECT * RENAME (mean AS avg_speed), ${status_of_mean} AS status
FROM (
    SELECT date_trunc('hour', event_time) AS hour_start, try_cast(floor(latitude * 100) AS INTEGER) AS cell_lat,
        try_cast(floor(longitude * 100) AS INTEGER) AS cell_lon, count(*) AS pings,
        count(DISTINCT nullif(vehicle_id, '')) AS vehicles, avg(speed) AS mean
    FROM ${clean_pings}
    WHERE ${on_globe} AND speed > 0 AND speed < 150
    GROUP BY ALL
)
