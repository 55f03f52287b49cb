WITH requested AS (
    SELECT *, date_trunc('hour', window_start) AS agg_time FROM ${history_append}
    WHERE window_start >= '2024-12-01' AND window_end <= '2025-01-02'
)
SELECT * FROM ${summary_of_request}
