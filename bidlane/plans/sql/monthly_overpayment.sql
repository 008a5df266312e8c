-- uses: prorated_lines
WITH paid AS (
    SELECT *
    FROM (SELECT *, min(rate) OVER (PARTITION BY order_ref) AS best FROM prorated_lines WHERE rate > 0)
    WHERE delivered
    QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY created_at DESC, rate) = 1
)
SELECT
    date_trunc('month', created_at)::DATE AS month_start,
    count(*) AS order_count,
    count(*) FILTER (rate = best) AS cheapest_orders,
    sum(rate) AS paid_total,
    sum(best) AS best_total,
    sum(rate - best) AS overpayment
FROM paid
GROUP BY month_start
