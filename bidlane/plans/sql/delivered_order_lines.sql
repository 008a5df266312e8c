-- uses: all_lines
SELECT order_ref, carrier_id, created_at, offer_type, rate_usd, delivered
FROM all_lines
QUALIFY bool_or(delivered) OVER (PARTITION BY order_ref)
