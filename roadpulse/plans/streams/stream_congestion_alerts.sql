WITH minutes AS MATERIALIZED (SELECT * FROM ${segment_window_status} WHERE second(window_start) = 0),
triples AS (
    SELECT segment_id, window_end AS raised_at
    FROM minutes
    WHERE status = 'congested'
    QUALIFY count(*) OVER (PARTITION BY segment_id ORDER BY window_start RANGE INTERVAL 2 MINUTE PRECEDING) = 3
)
SELECT segment_id, min(raised_at) - INTERVAL 3 MINUTE AS congested_since, min(raised_at) AS raised_at, cleared_at
FROM (
    SELECT *, (
        SELECT min(window_end) FROM minutes
        WHERE segment_id = triples.segment_id AND status <> 'congested' AND window_end > raised_at
    ) AS cleared_at
    FROM triples
)
GROUP BY segment_id, cleared_at
