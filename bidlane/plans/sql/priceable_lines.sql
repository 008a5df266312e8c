-- uses: cost_model_features
SELECT
    *,
    list_transform(
        [
            origin_city, destination_city, in_business_hours::VARCHAR,
            order_weekday::VARCHAR, order_month::VARCHAR, order_hour::VARCHAR,
            pickup_weekday::VARCHAR, pickup_month::VARCHAR, pickup_hour::VARCHAR
        ],
        lambda category: coalesce(category, '(missing)')
    ) AS categories
FROM cost_model_features
WHERE feet IS NOT NULL AND business_hours IS NOT NULL
