WITH centred AS (
    SELECT *, median(speed) OVER (PARTITION BY segment_id, hour(window_start)) AS usual_speed FROM ${measured_windows}
)
SELECT segment_id, window_start, avg_speed, usual_speed, median(abs(speed - usual_speed)) OVER alike AS usual_spread,
    if(speed < usual_speed, 'slower', 'faster') AS direction
FROM centred
WINDOW alike AS (PARTITION BY segment_id, hour(window_start))
QUALIFY count(*) OVER alike >= 30 AND usual_spread > 0 AND abs(speed - usual_speed) > 5 * usual_spread
