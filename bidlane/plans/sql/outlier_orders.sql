-- uses: rated_lines
WITH measures AS (
    SELECT order_ref, rate AS best_rate, count(*) OVER (PARTITION BY order_ref) AS offer_count, given_hours, feet
    FROM rated_lines
    QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY rate, created_at, given_hours, feet) = 1
)
SELECT
    *,
    best_rate < 0 OR abs(best_rate - avg(best_rate) OVER ()) > 2.5 * stddev_pop(best_rate) OVER () AS rate_abnormal,
    abs(offer_count - avg(offer_count) OVER ()) > 2.5 * stddev_pop(offer_count) OVER () AS count_abnormal,
    abs(given_hours - avg(given_hours) OVER ()) > 2.5 * stddev_pop(given_hours) OVER () AS hours_abnormal,
    feet < 0 OR abs(feet - avg(feet) OVER ()) > 2.5 * stddev_pop(feet) OVER () AS feet_abnormal
FROM measures
QUALIFY rate_abnormal OR count_abnormal OR hours_abnormal OR feet_abnormal
