WITH RECURSIVE links AS MATERIALIZED (
    SELECT from_segment, to_segment, ceil(median_seconds)::BIGINT AS toll FROM ${segment_flows} WHERE vehicles >= 2
),
routes (origin, destination, seconds, hops) AS (
    SELECT DISTINCT from_segment, from_segment, 0::BIGINT, 0 FROM links
    UNION ALL
    SELECT origin, to_segment, min(seconds + toll), hops + 1
    FROM routes JOIN links ON destination = from_segment
    WHERE seconds + toll <= 300
    GROUP BY origin, to_segment, hops
)
SELECT * FROM routes
WHERE origin <> destination
QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY seconds, hops) = 1
