SELECT
    unnest(regexp_extract_all(reference_number, '"([^"]*)"', 1)) AS order_ref,
    CASE WHEN strftime(try_cast(order_datetime_pst AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = order_datetime_pst
        THEN try_cast(order_datetime_pst AS TIMESTAMP) END AS ordered_at,
    CASE WHEN strftime(try_cast(pickup_deadline_pst AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = pickup_deadline_pst
        THEN try_cast(pickup_deadline_pst AS TIMESTAMP) END AS deadline_at,
    origin_3digit_zip AS origin_zip,
    destination_3digit_zip AS destination_zip,
    CASE WHEN isfinite(approximate_driving_route_mileage) THEN approximate_driving_route_mileage END AS miles,
    CASE WHEN isfinite(palletized_linear_feet) THEN palletized_linear_feet END AS feet,
    CASE WHEN isfinite(load_bar_count) THEN load_bar_count END AS load_bar_count,
    CASE WHEN isfinite(estimated_cost_at_order) THEN estimated_cost_at_order END AS estimated_cost,
    delivery_time_constraint, fd_enabled, exclusive_use_requested, hazardous, reefer_allowed,
    straight_truck_allowed, load_to_ride_requested, transport_mode
FROM freight_orders
