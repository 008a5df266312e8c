-- uses: order_mentions
SELECT
    order_ref, deadline_at,
    holiday_date IS NOT NULL AS on_holiday,
    coalesce(isodow(deadline_at) <= 5 AND NOT on_holiday, false) AS on_working_day,
    coalesce(isodow(deadline_at) <= 5 AND hour(deadline_at) BETWEEN 8 AND 18, false) AS in_business_hours
FROM order_mentions LEFT JOIN (SELECT DISTINCT * FROM holidays)
    ON holiday_date = deadline_at::DATE AND calendar_code = 'US-CA'
