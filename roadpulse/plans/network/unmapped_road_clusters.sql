WITH RECURSIVE dense AS MATERIALIZED (
    SELECT {
        'cell_lat': try_cast(floor(latitude * 1000) AS INTEGER),
            'cell_lon': try_cast(floor(longitude * 1000) AS INTEGER)
    } AS cell, count(*) AS inside, sum(latitude) AS lat_sum, sum(longitude) AS lon_sum
    FROM ${pings_with_roads}
    WHERE distance_km IS NULL AND ${on_globe}
        AND (latitude <> 0 OR longitude <> 0)
    GROUP BY ALL
    HAVING inside >= 3
),
reached (cell, other) AS (
    SELECT cell, cell FROM dense
    UNION
    SELECT reached.cell, dense.cell
    FROM reached
    JOIN dense ON abs(other.cell_lat - dense.cell.cell_lat) <= 1 AND abs(other.cell_lon - dense.cell.cell_lon) <= 1
)
SELECT root.cell_lat AS cell_lat, root.cell_lon AS cell_lon, count(*) AS cells, sum(inside)::BIGINT AS pings,
    sum(lat_sum) / sum(inside) AS lat, sum(lon_sum) / sum(inside) AS lon
FROM dense JOIN (SELECT cell, min(other) AS root FROM reached GROUP BY ALL) USING (cell)
GROUP BY ALL
