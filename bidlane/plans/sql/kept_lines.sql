-- uses: rated_lines, outlier_orders
SELECT * EXCLUDE (lower_bound, upper_bound)
FROM rated_lines ANTI JOIN outlier_orders USING (order_ref)
WHERE rate BETWEEN lower_bound AND upper_bound
