WITH judged AS (SELECT * FROM ${history_compact} WHERE status IN ('clear', 'slow', 'congested'))
SELECT *, pairs / sum(pairs) OVER (PARTITION BY segment_id, from_status) AS share
FROM (
    SELECT a.segment_id, a.status AS from_status, b.status AS to_status, count(*) AS pairs
    FROM judged AS a
    JOIN judged AS b ON a.segment_id = b.segment_id AND a.window_start + INTERVAL 60 SECOND = b.window_start
    GROUP BY ALL
)
