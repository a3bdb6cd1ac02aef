-- The number and extent of the shapes in each map cell of 1/64 degree (DuckDB).
WITH boxes AS (
    SELECT min(vertex.x) AS xmin, min(vertex.y) AS ymin, max(vertex.x) AS xmax, max(vertex.y) AS ymax
    FROM (
        SELECT shape_id, unnest(flatten(flatten(geom))) AS vertex
        FROM parcel_shapes
        WHERE list_count(geom) = len(geom) AND list_count(flatten(geom)) = len(flatten(geom))
    )
    GROUP BY shape_id
    HAVING bool_and(coalesce(isfinite(vertex.x) AND isfinite(vertex.y), false))
)
SELECT floor(32 * (boxes.xmin + boxes.xmax))::BIGINT AS cell_x,
       floor(32 * (boxes.ymin + boxes.ymax))::BIGINT AS cell_y,
       count(*) AS shapes,
       min(xmin) AS xmin,
       min(ymin) AS ymin,
       max(xmax) AS xmax,
       max(ymax) AS ymax
FROM boxes
GROUP BY cell_x, cell_y
