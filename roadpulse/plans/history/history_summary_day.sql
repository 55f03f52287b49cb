WITH requested AS (
    SELECT *, date_trunc('day', window_start) AS agg_time FROM status_history
    WHERE window_start >= '2024-09-01' AND window_end <= '2025-01-01'
)
SELECT * FROM ${summary_of_request}
