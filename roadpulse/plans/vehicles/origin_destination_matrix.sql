SELECT date_trunc('hour', departure) AS departure_hour, origin, destination, count(*) AS trips,
    count(DISTINCT vehicle_id) AS vehicles, avg(epoch(arrival - departure)) AS mean_seconds
FROM (
    SELECT vehicle_id, trip_no, arg_min(segment_id, entered_at) AS origin,
        arg_max(segment_id, entered_at) AS destination,
        min(entered_at) AS departure, max(last_seen_at) AS arrival
    FROM ${segment_passages}
    GROUP BY ALL
)
GROUP BY ALL
