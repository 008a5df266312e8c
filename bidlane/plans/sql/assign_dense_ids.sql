-- uses: all_lines
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY created_at, carrier_id, order_ref) AS place
    FROM all_lines
    WHERE created_at IS NOT NULL AND carrier_id IS NOT NULL
), ids AS (
    SELECT 'order' AS kind, order_ref AS source_id, place, created_at FROM placed
    UNION ALL
    SELECT 'carrier', carrier_id, place, created_at FROM placed
)
SELECT
    kind, source_id,
    row_number() OVER (PARTITION BY kind ORDER BY min(place)) AS dense_id,
    min(created_at) AS first_seen
FROM ids
GROUP BY kind, source_id
