-- The shoelace formula, around each zone's south-west corner for precision.
WITH projected AS (
    SELECT
        *,
        6378137 * radians(lon) AS px,
        6378137 * (atanh(sin(radians(lat))) - 0.0818191908426 * atanh(0.0818191908426 * sin(radians(lat)))) AS py
    FROM zone_vertices
), edges AS (
    SELECT
        zip3, state_code, polygon_no, ring_no,
        min(px) OVER (PARTITION BY zip3) AS west,
        min(py) OVER (PARTITION BY zip3) AS south,
        px - west AS x0,
        py - south AS y0,
        coalesce(lead(px) OVER ring, first(px) OVER ring) - west AS x1,
        coalesce(lead(py) OVER ring, first(py) OVER ring) - south AS y1
    FROM projected
    WINDOW ring AS (PARTITION BY zip3, polygon_no, ring_no ORDER BY vertex_no)
), signed AS (
    SELECT
        *,
        (x0 * y1 - x1 * y0) * if(ring_no = 0, 1, -1)
            * sign(sum(x0 * y1 - x1 * y0) OVER (PARTITION BY zip3, polygon_no, ring_no)) AS weight
    FROM edges
), zones AS (
    SELECT
        zip3,
        min(state_code) AS state_code,
        CASE WHEN sum(weight) > 0 THEN min(west) + sum((x0 + x1) * weight) / (3 * sum(weight)) END AS x,
        CASE WHEN sum(weight) > 0 THEN min(south) + sum((y0 + y1) * weight) / (3 * sum(weight)) END AS y
    FROM signed
    GROUP BY zip3
)
SELECT
    *, coalesce(x > -14e6 AND y > 2.5e6 AND coalesce(state_code, '') NOT IN ('HI', 'AK', 'PR'), false) AS continental
FROM zones
