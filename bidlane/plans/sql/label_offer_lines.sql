-- uses: labelled_lines
SELECT
    order_ref, n_offer, carrier_id, created_at, rate, offer_is_ftl, delivered,
    offer_count, ftl_offer_count, min_rate, is_minimum
FROM labelled_lines
