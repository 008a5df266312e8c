-- uses: labelled_lines
SELECT
    order_ref,
    count(*) AS offer_count,
    arg_min(rate, n_offer) AS first_rate,
    min(rate) AS min_rate,
    count(*) FILTER (rate < best_before) AS price_drops,
    date_diff('second', min(created_at), min(created_at) FILTER (is_minimum = 1)) // 3600 AS hours_to_cheapest
FROM (
    SELECT *, min(rate) OVER earlier AS best_before
    FROM labelled_lines
    WINDOW earlier AS (PARTITION BY order_ref ORDER BY n_offer ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY order_ref
