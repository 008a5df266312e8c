-- uses: kept_lines
SELECT
    *,
    row_number() OVER (same_order ORDER BY created_at, carrier_id, rate, offer_is_ftl, delivered) - 1 AS n_offer,
    count(*) OVER same_order AS offer_count,
    count(*) FILTER (offer_is_ftl = 1) OVER same_order AS ftl_offer_count,
    min(rate) OVER same_order AS min_rate,
    (rate = min_rate)::INT AS is_minimum
FROM kept_lines
WINDOW same_order AS (PARTITION BY order_ref)
