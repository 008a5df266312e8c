-- uses: all_lines
SELECT
    row_number() OVER (ORDER BY created_at, carrier_id, order_ref, rate_usd) - 1 AS line_no,
    created_at, carrier_id, order_ref, rate_usd
FROM all_lines
