SELECT own.segment_id, other.segment_id AS neighbour_id, ${great_circle_km} AS distance_km,
    latitude = lat AND longitude = lon AND other.ord < own.ord AS shadowed
FROM (SELECT segment_id, ord, lat AS latitude, lon AS longitude FROM road_segments) AS own, road_segments AS other
WHERE own.segment_id <> other.segment_id AND distance_km < 2
