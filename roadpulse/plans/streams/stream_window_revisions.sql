WITH delivered AS (SELECT *, time_bucket(INTERVAL 6 HOUR, received_at) AS delivery FROM ${pings_in_windows})
SELECT * RENAME (delivery AS delivery_start) FROM ${revisions_by_delivery}
