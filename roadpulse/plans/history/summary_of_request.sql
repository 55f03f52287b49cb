-- The summary of the rows in requested, which have their agg_time.
SELECT agg_time, segment_id, status, round_even(avg(avg_speed) * 100, 0) / 100 AS avg_speed_agg,
    sum(vehicle_count)::BIGINT AS total_vehicles
FROM requested
GROUP BY ALL
