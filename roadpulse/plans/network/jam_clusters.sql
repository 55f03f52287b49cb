WITH RECURSIVE jams AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY episode_start, ord) AS jam
    FROM ${congestion_episodes} JOIN road_segments USING (segment_id)
),
links AS MATERIALIZED (
    SELECT a.jam AS here, b.jam AS there
    FROM jams AS a JOIN ${neighbour_segments} USING (segment_id) JOIN jams AS b ON b.segment_id = neighbour_id
    WHERE a.episode_start < b.episode_end AND b.episode_start < a.episode_end
),
reached (jam, here) AS (SELECT jam, jam FROM jams UNION SELECT jam, there FROM reached JOIN links USING (here))
SELECT segment_id, episode_start, arg_min(segment_id, jam) OVER together AS cluster_segment,
    min(episode_start) OVER together AS cluster_start, max(episode_end) OVER together AS cluster_end,
    count(DISTINCT segment_id) OVER together AS cluster_segments
FROM jams JOIN (SELECT jam, min(here) AS root FROM reached GROUP BY ALL) USING (jam)
WINDOW together AS (PARTITION BY root)
