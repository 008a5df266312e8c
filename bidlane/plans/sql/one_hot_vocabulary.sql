-- uses: category_slots
SELECT
    [
        'origin_city', 'destination_city', 'in_business_hours', 'order_weekday', 'order_month', 'order_hour',
        'pickup_weekday', 'pickup_month', 'pickup_hour'
    ][feature_no] AS feature,
    category, line_count, slot
FROM category_slots
