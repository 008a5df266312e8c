-- uses: typed_offers, typical_lines
WITH labels AS (
    UNPIVOT (SELECT COLUMNS('_city$|_month$|_weekday$|_hour$')::VARCHAR FROM typical_lines)
    ON COLUMNS(*) INTO NAME section VALUE label
)
SELECT section, label, count(*) AS line_count
FROM labels
GROUP BY section, label
QUALIFY section NOT LIKE '%city' OR row_number() OVER (PARTITION BY section ORDER BY line_count DESC, label) <= 20
UNION ALL
SELECT 'offer_type', offer_type, sum(greatest(coalesce(len(order_refs), 0), 1))::BIGINT
FROM typed_offers
WHERE offer_type IN ('quote', 'pool')
GROUP BY offer_type
