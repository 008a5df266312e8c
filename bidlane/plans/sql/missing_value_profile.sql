WITH cells AS (
    SELECT 'freight_offers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM freight_offers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'freight_orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM freight_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name, column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(cell) FILTER (CASE
        WHEN column_name = 'reference_number' THEN cell NOT LIKE '%"%"%'
        WHEN column_name IN ('created_on_hq', 'order_datetime_pst', 'pickup_deadline_pst')
            THEN strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM cell
        WHEN column_name IN (
            'rate_usd', 'approximate_driving_route_mileage', 'palletized_linear_feet', 'load_bar_count',
            'estimated_cost_at_order'
        ) THEN NOT isfinite(try_cast(cell AS DOUBLE))
    END) AS unreadable_count
FROM cells
GROUP BY table_name, column_name
