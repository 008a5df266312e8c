-- uses: prorated_lines
SELECT
    order_ref, carrier_id, created_at, rate,
    count(*) OVER earlier AS earlier_offers,
    count(*) FILTER (offer_type = 'quote') OVER earlier AS earlier_quotes,
    min(rate) OVER earlier AS best_so_far,
    coalesce(rate < best_so_far, true) AS is_new_best
FROM prorated_lines
WHERE rate IS NOT NULL
WINDOW earlier AS (
    PARTITION BY order_ref ORDER BY created_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
)
