WITH pings AS ${avro_pings},
delivered AS (SELECT *, if(received_at < '2025-01-01', 1, 2) AS delivery FROM ${pings_in_windows})
SELECT * RENAME (delivery AS run_no) FROM ${revisions_by_delivery}
