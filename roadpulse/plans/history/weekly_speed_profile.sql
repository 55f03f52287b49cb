SELECT segment_id, isodow(window_start)::INTEGER AS iso_weekday, hour(window_start)::INTEGER AS hour_of_day,
    count(DISTINCT window_start::DATE) AS days, count(*) AS windows,
    sum(speed * vehicle_count) / sum(vehicle_count) AS typical_speed, avg(vehicle_count) AS mean_count,
    avg((status = 'congested')::INTEGER) AS congested_share
FROM ${measured_windows}
GROUP BY ALL
