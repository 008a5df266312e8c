-- uses: prorated_lines
SELECT
    order_ref,
    count(*) OVER (PARTITION BY order_ref) AS offer_count,
    rate AS min_rate,
    count(*) OVER (PARTITION BY order_ref, rate) AS cheapest_count,
    carrier_id, created_at, offer_type,
    rank() OVER (PARTITION BY order_ref ORDER BY created_at) - 1 AS offers_before
FROM prorated_lines
WHERE rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY rate, created_at, carrier_id, offer_type) = 1
