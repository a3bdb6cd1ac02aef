-- The shapes whose bounding box meets the map window around each campus (DuckDB).
WITH boxes AS (
    SELECT shape_id, min(vertex.x) AS xmin, min(vertex.y) AS ymin, max(vertex.x) AS xmax, max(vertex.y) AS ymax
    FROM (
        SELECT shape_id, unnest(flatten(flatten(geom))) AS vertex
        FROM parcel_shapes
        WHERE list_count(geom) = len(geom) AND list_count(flatten(geom)) = len(flatten(geom))
    )
    GROUP BY shape_id
    HAVING bool_and(coalesce(isfinite(vertex.x) AND isfinite(vertex.y), false))
),
places AS (
    SELECT campus_id,
           list_transform([longitude, latitude], lambda cell: try_cast(
               regexp_extract(cell, '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE
           )) AS place
    FROM campus_rows
),
windows AS (
    SELECT campus_id, place[1] - 0.02 AS west, place[2] - 0.005 AS south, place[1] + 0.02 AS east, place[2] + 0.005 AS north
    FROM places
)
SELECT campus_id, shape_id, src, xmin >= west AND ymin >= south AND xmax <= east AND ymax <= north AS inside, geom
FROM windows
JOIN boxes ON xmin <= east AND xmax >= west AND ymin <= north AND ymax >= south
JOIN parcel_shapes USING (shape_id)
