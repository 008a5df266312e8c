-- Each span between order and deadline, walked day by day.
-- uses: order_mentions
WITH spans AS (
    SELECT DISTINCT
        ordered_at, deadline_at, least(ordered_at, deadline_at) AS opens, greatest(ordered_at, deadline_at) AS closes
    FROM order_mentions
    WHERE ordered_at IS NOT NULL AND deadline_at IS NOT NULL
), span_days AS (
    SELECT *, unnest(generate_series(date_trunc('day', opens), closes, INTERVAL 1 DAY)) AS midnight FROM spans
), worked AS (
    SELECT
        ordered_at, deadline_at,
        isodow(midnight) <= 5
            AND midnight::DATE NOT IN (SELECT holiday_date FROM holidays WHERE calendar_code = 'US') AS is_working_day,
        date_diff('second', greatest(opens, midnight + INTERVAL 8 HOUR), least(closes, midnight + INTERVAL 18 HOUR))
            AS overlap
    FROM span_days
)
SELECT ordered_at, deadline_at, (sum(is_working_day::INT * greatest(overlap, 0)) // 3600)::BIGINT AS business_hours
FROM worked
GROUP BY ALL
