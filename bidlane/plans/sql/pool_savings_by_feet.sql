-- uses: prorated_lines
WITH savings AS (
    SELECT
        max(feet) AS longest,
        min(rate) FILTER (offer_type = 'quote') - min(rate) FILTER (offer_type = 'pool') AS saving
    FROM prorated_lines
    WHERE rate > 0
    GROUP BY order_ref
)
SELECT
    floor(longest / 5)::BIGINT * 5 AS feet_bin,
    count(*) AS order_count,
    count(*) FILTER (saving > 0) AS pool_cheaper_orders,
    avg(saving) AS mean_saving,
    median(saving) AS median_saving
FROM savings
WHERE saving IS NOT NULL AND longest < 60
GROUP BY feet_bin
