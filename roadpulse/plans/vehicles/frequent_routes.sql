WITH RECURSIVE moves AS MATERIALIZED ${passage_moves},
driven_runs AS (
    SELECT vehicle_id, trip_no, passage_no, driven, [segment_id] AS roads, entered_at AS began_at, entered_at FROM moves
    UNION ALL
    SELECT vehicle_id, trip_no, next.passage_no, next.driven, list_append(roads, segment_id), began_at, next.entered_at
    FROM driven_runs AS run JOIN moves AS next USING (vehicle_id, trip_no)
    WHERE next.passage_no = run.passage_no + 1 AND run.driven AND NOT list_contains(roads, segment_id)
),
frequent AS MATERIALIZED (
    SELECT roads, count(*) AS runs, count(DISTINCT vehicle_id) AS vehicles,
        median(epoch(entered_at - began_at)) AS median_seconds
    FROM driven_runs
    WHERE len(roads) >= 3
    GROUP BY roads
    HAVING vehicles >= 5
)
SELECT array_to_string(roads, '>') AS route, len(roads)::INTEGER AS segments, runs, vehicles, median_seconds
FROM frequent AS part
WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT roads AS whole, list_position(roads, part.roads[1]) AS first FROM frequent)
    WHERE len(whole) > len(part.roads) AND whole[first : first + len(part.roads) - 1] = part.roads
)
