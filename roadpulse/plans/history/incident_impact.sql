WITH latest AS MATERIALIZED ${history_compact},
free_flow AS (
    SELECT segment_id, quantile_cont(avg_speed::DOUBLE, 0.85) AS fast
    FROM latest WHERE avg_speed > 0 AND avg_speed < 150 GROUP BY ALL
),
delays AS MATERIALIZED (
    SELECT segment_id, episode_start, episode_end, sum(
        if(isfinite(avg_speed), least(1, greatest(0, 1 - avg_speed::DOUBLE / greatest(fast, 20))), 0)
        * 30 * greatest(vehicle_count, 0)
    ) AS delay
    FROM ${congestion_episodes} JOIN latest USING (segment_id) LEFT JOIN free_flow USING (segment_id)
    WHERE status = 'congested' AND episode_start <= window_start AND window_start < window_end
        AND window_end <= episode_end
    GROUP BY ALL
),
reports AS (
    SELECT *, if(ended_at > started_at, ended_at, started_at + INTERVAL 15 MINUTE) AS over_at FROM incident_reports
),
observed AS (
    SELECT report_id FROM reports JOIN latest USING (segment_id)
    WHERE window_start < over_at AND started_at < window_end
)
SELECT report_id, report.segment_id, kind,
    CASE WHEN count(episode_start) > 0 THEN 'jam' WHEN report_id IN (FROM observed) THEN 'no_jam' ELSE 'no_data'
    END AS verdict,
    count(episode_start) AS jams, max(epoch(started_at - episode_start)) AS lead_seconds,
    max(epoch(episode_end - started_at)) AS recovery_seconds, sum(delay) AS delay
FROM reports AS report
LEFT JOIN delays ON delays.segment_id = report.segment_id AND episode_start < over_at AND started_at < episode_end
GROUP BY report_id, report.segment_id, kind
