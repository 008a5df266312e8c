-- uses: rated_lines
SELECT
    order_ref, carrier_id, created_at, rate,
    if(rate < lower_bound, 'low', 'high') AS direction, lower_bound, upper_bound
FROM rated_lines
WHERE rate NOT BETWEEN lower_bound AND upper_bound
