-- uses: prorated_lines
SELECT
    carrier_id,
    count(*) AS line_count,
    count(DISTINCT order_ref) AS order_count,
    count(DISTINCT created_at) AS offer_count,
    count(*) FILTER (offer_type = 'pool') AS pool_lines,
    count(*) FILTER (rate = best) AS cheapest_lines,
    count(*) FILTER (delivered) AS delivered_lines,
    median(rate / best) AS median_markup
FROM (SELECT *, min(rate) OVER (PARTITION BY order_ref) AS best FROM prorated_lines WHERE rate > 0)
WHERE carrier_id IS NOT NULL
GROUP BY carrier_id
