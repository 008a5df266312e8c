-- uses: all_lines
SELECT
    order_ref, carrier_id, created_at, rate_usd, offer_type, delivered, ordered_at, deadline_at,
    origin_zip, destination_zip, miles, feet, estimated_cost, given_hours, remaining_hours
FROM all_lines
