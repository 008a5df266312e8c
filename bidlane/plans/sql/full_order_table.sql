-- uses: kept_lines
SELECT
    * EXCLUDE (offer_type, origin_zone, destination_zone),
    count(*) OVER (PARTITION BY order_ref) AS offer_count,
    (sum(offer_is_ftl) OVER (PARTITION BY order_ref))::BIGINT AS ftl_offer_count
FROM kept_lines
QUALIFY row_number() OVER (
    PARTITION BY order_ref ORDER BY rate, created_at, carrier_id, offer_is_ftl, kept_lines
) = 1
