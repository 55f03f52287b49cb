SELECT *, moves / sum(moves) OVER (PARTITION BY from_segment) AS share
FROM (
    SELECT segment_id AS from_segment, next_segment_id AS to_segment, count(*) AS moves,
        count(DISTINCT vehicle_id) AS vehicles, median(travel_seconds) AS median_seconds
    FROM ${segment_passages}
    WHERE next_segment_id IS NOT NULL
    GROUP BY ALL
)
