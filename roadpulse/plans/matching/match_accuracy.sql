WITH judged AS MATERIALIZED (
    SELECT segment_id_actual AS truth, if(distance_km IS NULL, NULL, segment_id) AS found
    FROM ${pings_with_roads}
    WHERE segment_id_actual IN (SELECT segment_id FROM road_segments)
),
counted AS (
    SELECT segment_id,
        (SELECT count(*) FROM judged WHERE truth = segment_id) AS labelled,
        (SELECT count(*) FROM judged WHERE found = segment_id) AS assigned,
        (SELECT count(*) FROM judged WHERE truth = segment_id AND found = truth) AS correct,
        (SELECT count(*) FROM judged WHERE truth = segment_id AND found IS NULL) AS missed
    FROM road_segments
)
SELECT *, correct / nullif(assigned, 0) AS match_precision, correct / nullif(labelled, 0) AS match_recall, (
    SELECT found FROM judged JOIN road_segments AS other ON found = other.segment_id
    WHERE truth = counted.segment_id AND found <> truth
    GROUP BY found, ord ORDER BY count(*) DESC, ord LIMIT 1
) AS confused_with
FROM counted
