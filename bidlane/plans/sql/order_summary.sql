-- uses: labelled_lines
SELECT
    order_ref, offer_count, ftl_offer_count, rate, created_at, carrier_id, offer_is_ftl,
    ordered_at, deadline_at, miles, feet, estimated_cost, given_hours
FROM labelled_lines
QUALIFY row_number() OVER (
    PARTITION BY order_ref
    ORDER BY rate, created_at, carrier_id, offer_is_ftl, ordered_at, deadline_at, miles, feet, estimated_cost
) = 1
