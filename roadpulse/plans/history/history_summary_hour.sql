WITH requested AS (
    SELECT *, date_trunc('hour', window_start) AS agg_time FROM status_history
    WHERE window_start >= '2024-09-16 08:00:00' AND window_end <= '2024-12-31 23:53:00'
)
SELECT * FROM ${summary_of_request}
