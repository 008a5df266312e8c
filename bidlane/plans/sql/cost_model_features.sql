-- uses: filled_lines, working_hours
WITH shares AS (
    SELECT
        *, CASE WHEN carrier_id IS NOT NULL THEN sum(feet) OVER (PARTITION BY carrier_id, created_at) END AS total_feet
    FROM filled_lines
    WHERE miles IS NOT NULL
)
SELECT
    order_ref, carrier_id, created_at, offer_type, delivered, rate_usd,
    CASE offer_type
        WHEN 'pool' THEN rate_usd * feet / nullif(total_feet, 0) WHEN 'quote' THEN rate_usd ELSE 0 * abs(rate_usd)
    END AS rate,
    origin_city, destination_city, miles, feet, remaining_hours, business_hours,
    isodow(created_at) <= 5 AND hour(created_at) BETWEEN 8 AND 18 AS in_business_hours,
    isodow(ordered_at)::INT - 1 AS order_weekday,
    month(ordered_at)::INT AS order_month,
    hour(ordered_at)::INT AS order_hour,
    isodow(deadline_at)::INT - 1 AS pickup_weekday,
    month(deadline_at)::INT AS pickup_month,
    hour(deadline_at)::INT AS pickup_hour
FROM shares LEFT JOIN working_hours USING (ordered_at, deadline_at)
