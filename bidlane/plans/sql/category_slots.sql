-- uses: priceable_lines
SELECT
    feature_no, category,
    count(*) AS line_count,
    least(row_number() OVER (PARTITION BY feature_no ORDER BY line_count DESC, category) - 1, 29)::INT AS slot
FROM (SELECT unnest(range(1, 10)) AS feature_no, unnest(categories) AS category FROM priceable_lines WHERE delivered)
GROUP BY feature_no, category
