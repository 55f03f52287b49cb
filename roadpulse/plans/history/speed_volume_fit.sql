SELECT segment_id, count(*) AS windows, regr_slope(speed, vehicle_count) AS slope,
    regr_intercept(speed, vehicle_count) AS intercept,
    if(min(speed) < max(speed), pow(corr(speed, vehicle_count), 2), NULL) AS r_squared
FROM ${measured_windows}
GROUP BY segment_id
HAVING windows >= 10 AND count(DISTINCT vehicle_count) > 1
