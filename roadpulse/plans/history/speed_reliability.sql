SELECT segment_id, count(*) AS windows, quantile_cont(speed, 0.15) AS p15_speed, median(speed) AS median_speed,
    free_flow_speed, avg((speed < free_flow_speed / 2)::INTEGER) AS slowed_share
FROM (SELECT *, quantile_cont(speed, 0.85) OVER (PARTITION BY segment_id) AS free_flow_speed FROM ${measured_windows})
GROUP BY ALL
