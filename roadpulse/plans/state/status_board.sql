SELECT segment_id, segment_name, shown AS status, ${status_colour} AS colour,
    avg_speed, coalesce(round(avg_speed::VARCHAR::DECIMAL(38, 18), 1)::VARCHAR, 'N/A') AS speed_text,
    coalesce(vehicle_count::VARCHAR, 'N/A') AS count_text, window_end
FROM (
    SELECT *, coalesce(nullif(status, ''), 'unknown') AS shown
    FROM road_segments LEFT JOIN ${state_decode} USING (segment_id)
)
