-- uses: filled_lines
SELECT order_ref, carrier_id, created_at, origin_city, destination_city, miles, miles_source
FROM filled_lines
