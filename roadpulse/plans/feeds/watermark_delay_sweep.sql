WITH lags AS (
    SELECT max(epoch_us(event_time)) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_us(event_time) AS micros
    FROM ${matched_pings}
)
SELECT *, late_pings / nullif(pings, 0) AS late_share
FROM (
    SELECT delay_seconds, (SELECT count(*) FROM lags) AS pings,
        (SELECT count(*) FROM lags WHERE micros > delay_seconds * 1e6) AS late_pings
    FROM unnest([30, 60, 120, 300, 900, 3600]) AS delays (delay_seconds)
)
