WITH totals AS (
    SELECT coalesce(district, 'unknown') AS district, date_trunc('month', episode_start)::DATE AS month_start,
        segment_id, segment_name, ord, sum(duration_seconds) AS congested_seconds, count(*) AS episodes
    FROM ${congestion_episodes} JOIN road_segments USING (segment_id)
    GROUP BY ALL
)
SELECT district, month_start,
    (row_number() OVER (PARTITION BY district, month_start ORDER BY congested_seconds DESC, ord))::INTEGER AS place,
    segment_id, segment_name, congested_seconds, episodes
FROM totals
QUALIFY place <= 10
