-- uses: cost_model_features
WITH prices AS (
    SELECT count(*) AS rate_count, list(rate_usd ORDER BY rate_usd) AS sorted
    FROM cost_model_features
    WHERE rate_usd IS NOT NULL
)
SELECT
    rate_count,
    (sorted[1 + floor((rate_count - 1) * 0.25)::INT] + sorted[1 + ceil((rate_count - 1) * 0.25)::INT]) / 2 AS q1,
    (sorted[1 + floor((rate_count - 1) * 0.75)::INT] + sorted[1 + ceil((rate_count - 1) * 0.75)::INT]) / 2 AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence
FROM prices
