-- uses: kept_lines
SELECT
    order_ref, carrier_id, created_at,
    COLUMNS('^(miles|feet|estimated_cost|given_hours|remaining_hours)$') / coalesce(nullif(
        max(abs(COLUMNS('^(miles|feet|estimated_cost|given_hours|remaining_hours)$'))) FILTER (delivered = 1) OVER (), 0
    ), 1) AS '\1_scaled',
    coalesce(list_position(approvals, is_offer_approved), 0) - 1 AS is_offer_approved_code,
    coalesce(list_position(modes, estimated_mode_is_ftl), 0) - 1 AS estimated_mode_is_ftl_code,
    coalesce(list_position(order_weeks, order_week), 0) - 1 AS order_week_code,
    coalesce(list_position(deadline_months, deadline_month), 0) - 1 AS deadline_month_code,
    coalesce(list_position(deadline_days, deadline_day), 0) - 1 AS deadline_day_code,
    coalesce(list_position(offer_weekdays, offer_weekday), 0) - 1 AS offer_weekday_code
FROM kept_lines, (
    SELECT
        list_sort(list(DISTINCT is_offer_approved)) AS approvals,
        list_sort(list(DISTINCT estimated_mode_is_ftl)) AS modes,
        list_sort(list(DISTINCT order_week)) AS order_weeks,
        list_sort(list(DISTINCT deadline_month)) AS deadline_months,
        list_sort(list(DISTINCT deadline_day)) AS deadline_days,
        list_sort(list(DISTINCT offer_weekday)) AS offer_weekdays
    FROM kept_lines
    WHERE delivered = 1
)
