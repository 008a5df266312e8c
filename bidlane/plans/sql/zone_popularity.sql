-- uses: filled_lines, zone_centroids
WITH line_ends AS (
    SELECT unnest(['origin', 'destination']) AS side, unnest([origin_zip, destination_zip]) AS zip3
    FROM filled_lines
    WHERE miles IS NOT NULL
)
SELECT side, zip3, count(*) AS line_count, x, y
FROM line_ends JOIN zone_centroids USING (zip3)
WHERE continental
GROUP BY ALL
