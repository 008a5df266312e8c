-- uses: prorated_lines
SELECT order_ref, carrier_id, created_at, offer_type, rate_usd, feet, total_feet, rate
FROM prorated_lines
