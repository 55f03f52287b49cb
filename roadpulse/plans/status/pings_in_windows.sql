SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) - to_seconds(back) AS window_start,
    window_start + INTERVAL 60 SECOND AS window_end
FROM ${matched_pings}, unnest([0, 30]) AS starts (back)
