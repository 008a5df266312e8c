-- uses: priceable_lines, category_slots
WITH positions AS (
    SELECT feature_no, category, 3 + dense_rank() OVER (ORDER BY feature_no, slot) AS position FROM category_slots
), ones AS (
    SELECT categories, string_agg(position, ',' ORDER BY position) AS hot_positions
    FROM (
        SELECT categories, unnest(range(1, 10)) AS feature_no, unnest(categories) AS category
        FROM (SELECT DISTINCT categories FROM priceable_lines)
    ) JOIN positions USING (feature_no, category)
    GROUP BY categories
)
SELECT
    order_ref, carrier_id, created_at,
    miles / coalesce(nullif(max(abs(miles)) FILTER (delivered) OVER (), 0), 1) AS miles_scaled,
    feet / coalesce(nullif(max(abs(feet)) FILTER (delivered) OVER (), 0), 1) AS feet_scaled,
    business_hours / coalesce(nullif(max(business_hours) FILTER (delivered) OVER (), 0), 1) AS business_hours_scaled,
    remaining_hours / coalesce(nullif(max(remaining_hours) FILTER (delivered) OVER (), 0), 1) AS remaining_hours_scaled,
    (SELECT coalesce(max(position) + 1, 4) FROM positions)::INT AS vector_size,
    coalesce(hot_positions, '') AS hot_positions
FROM priceable_lines LEFT JOIN ones USING (categories)
