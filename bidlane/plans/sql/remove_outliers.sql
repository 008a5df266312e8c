-- uses: kept_lines
SELECT order_ref, carrier_id, created_at, rate, miles, feet, given_hours, remaining_hours, offer_is_ftl, delivered
FROM kept_lines
