WITH ended AS (
    SELECT segment_id, window_end::TIMESTAMP AS at_time, arg_max(status, window_start) AS status
    FROM ${history_compact}
    GROUP BY ALL
),
board AS (
    SELECT segment_id, at_time
    FROM generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR) AS hours (at_time)
    LEFT JOIN road_segments ON true
)
SELECT board.at_time, count(*) FILTER (status = 'clear') AS clear_segments,
    count(*) FILTER (status = 'slow') AS slow_segments, count(*) FILTER (status = 'congested') AS congested_segments,
    count(board.segment_id) - clear_segments - slow_segments - congested_segments AS unknown_segments
FROM board ASOF LEFT JOIN ended USING (segment_id, at_time)
GROUP BY board.at_time
