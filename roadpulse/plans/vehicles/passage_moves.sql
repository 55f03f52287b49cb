-- Each passage, and whether a car could drive from its last point to the first of the next.
SELECT * EXCLUDE (lat, lon, latitude, longitude, reached_at),
    coalesce(${great_circle_km} / epoch(reached_at - last_seen_at) * 3600 < 150, false) AS driven
FROM (
    WITH points AS MATERIALIZED ${vehicle_tracks}
    SELECT passage.*, leaving.latitude AS lat, leaving.longitude AS lon, lead(entering.latitude) OVER trip AS latitude,
        lead(entering.longitude) OVER trip AS longitude, lead(entered_at) OVER trip AS reached_at,
        row_number() OVER trip AS passage_no
    FROM ${segment_passages} AS passage
    JOIN points AS entering ON entering.vehicle_id = passage.vehicle_id AND entering.event_time = entered_at
    JOIN points AS leaving ON leaving.vehicle_id = passage.vehicle_id AND leaving.event_time = last_seen_at
    WINDOW trip AS (PARTITION BY passage.vehicle_id, trip_no ORDER BY entered_at)
)
