WITH RECURSIVE pairs AS MATERIALIZED ${neighbour_segments},
filled (segment_id, wave, est_speed) USING KEY (segment_id) AS (
    SELECT segment_id, 0, avg_speed FROM ${state_decode}
    WHERE isfinite(avg_speed) AND window_end >= '2024-12-31 23:52:00'
    UNION ALL
    SELECT neighbour_id, max(wave) + 1, avg(est_speed)
    FROM recurring.filled JOIN pairs USING (segment_id)
    WHERE neighbour_id NOT IN (SELECT segment_id FROM recurring.filled)
    GROUP BY neighbour_id
)
SELECT segment_id, wave, est_speed FROM road_segments LEFT JOIN filled USING (segment_id)
