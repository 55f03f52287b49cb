WITH received AS (
    SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS received,
        count(*) FILTER (event_time IS NULL) AS bad_time,
        count(event_time) FILTER (latitude IS NULL OR longitude IS NULL OR speed IS NULL) AS missing_field,
        count(*) FILTER (coalesce(vehicle_id, '') = '') AS no_vehicle
    FROM (SELECT *, timestamp_text AS iso_text, ${iso_instant} AS event_time FROM pings)
    GROUP BY ALL
),
clean AS (
    SELECT date_trunc('hour', received_at) AS received_hour, count(*) - count(distance_km) AS unmatched,
        count(distance_km) AS matched, count(distance_km) FILTER (NOT (speed > 0 AND speed < 150)) AS implausible
    FROM ${pings_with_roads}
    GROUP BY ALL
)
SELECT received_hour, received, bad_time, missing_field, coalesce(unmatched, 0) AS unmatched,
    coalesce(matched, 0) AS matched, coalesce(implausible, 0) AS implausible_speed, no_vehicle
FROM received LEFT JOIN clean USING (received_hour)
