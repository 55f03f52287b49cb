WITH deliveries AS (
    SELECT *, row_number() OVER (ORDER BY delivery_start) - 1 AS epoch_id
    FROM (SELECT DISTINCT time_bucket(INTERVAL 6 HOUR, received_at) AS delivery_start FROM pings)
),
status_updates AS (SELECT * FROM ${stream_window_revisions} JOIN deliveries USING (delivery_start))
SELECT * FROM ${update_batch_metrics}
