SELECT segment_id, ord IS NOT NULL AS listed, window_end AS state_end, history_end,
    epoch(history_end - state_end) AS lag_seconds, CASE
        WHEN state_end IS NULL THEN if(history_end IS NULL, 'no_data', 'no_state')
        WHEN history_end IS NULL THEN 'no_history'
        WHEN lag_seconds = 0 THEN 'level'
        ELSE if(lag_seconds > 0, 'state_behind', 'state_ahead')
    END AS verdict
FROM road_segments
FULL JOIN ${state_decode} USING (segment_id)
FULL JOIN (SELECT segment_id, max(window_end)::TIMESTAMP AS history_end FROM status_history GROUP BY ALL)
    USING (segment_id)
