-- An hour is one file as long as it is smaller than Spark's advisory partition size.
SELECT date_trunc('hour', window_start) AS hour_start, segment_id, count(*) AS row_count,
    count(DISTINCT epoch_id) AS epochs, coalesce(sum(vehicle_count), 0)::BIGINT AS total_vehicles, 1 AS files
FROM ${archive_hourly}
WHERE destination = 'archive'
GROUP BY hour_start, segment_id
