-- The rows in delivered, which are pings in windows with a delivery, and that delivery's watermark.
SELECT *, coalesce(window_end <= watermark, false) AS is_lost
FROM (
    SELECT *, max(event_time) OVER (ORDER BY delivery RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) - INTERVAL 2 MINUTE
        AS watermark
    FROM delivered
)
