-- uses: complete_lines, located_prefixes
WITH shares AS (
    SELECT *, sum(feet) OVER (PARTITION BY carrier_id, created_at) AS total_feet
    FROM complete_lines
    WHERE given_hours >= 0 AND remaining_hours >= 0
), located AS (
    SELECT
        shares.*,
        origin.zip3 AS origin_zone, origin.x AS origin_x, origin.y AS origin_y,
        destination.zip3 AS destination_zone, destination.x AS destination_x, destination.y AS destination_y,
        row_number() OVER (ORDER BY created_at, carrier_id, order_ref) AS place
    FROM shares
    JOIN located_prefixes origin ON origin.prefix = origin_zip
    JOIN located_prefixes destination ON destination.prefix = destination_zip
), appearances AS (
    SELECT
        *,
        min(place) OVER (PARTITION BY order_ref) AS order_place,
        min(place) OVER (PARTITION BY carrier_id) AS carrier_place
    FROM located
)
SELECT
    order_ref, carrier_id,
    dense_rank() OVER (ORDER BY order_place) AS order_no,
    dense_rank() OVER (ORDER BY carrier_place) AS carrier_no,
    created_at, ordered_at, deadline_at,
    CASE offer_type
        WHEN 'pool' THEN rate_usd * feet / nullif(total_feet, 0) WHEN 'quote' THEN rate_usd ELSE 0
    END AS rate,
    miles, feet, load_bar_count, estimated_cost, given_hours, remaining_hours,
    origin_x, origin_y, destination_x, destination_y,
    is_offer_approved::INT AS is_offer_approved,
    delivered::INT AS delivered,
    fd_enabled::INT AS fd_enabled,
    exclusive_use_requested::INT AS exclusive_use_requested,
    hazardous::INT AS hazardous,
    reefer_allowed::INT AS reefer_allowed,
    straight_truck_allowed::INT AS straight_truck_allowed,
    load_to_ride_requested::INT AS load_to_ride_requested,
    (isodow(deadline_at) <= 5 AND holiday_date IS NULL)::INT AS deadline_on_weekday,
    (offer_type = 'quote')::INT AS offer_is_ftl,
    (transport_mode = 'FTL')::INT AS estimated_mode_is_ftl,
    month(ordered_at)::INT AS order_month, day(ordered_at)::INT AS order_day,
    isodow(ordered_at)::INT - 1 AS order_weekday, week(ordered_at)::INT AS order_week,
    month(deadline_at)::INT AS deadline_month, day(deadline_at)::INT AS deadline_day,
    isodow(deadline_at)::INT - 1 AS deadline_weekday, week(deadline_at)::INT AS deadline_week,
    month(created_at)::INT AS offer_month, day(created_at)::INT AS offer_day,
    isodow(created_at)::INT - 1 AS offer_weekday, week(created_at)::INT AS offer_week,
    offer_type, origin_zone, destination_zone
FROM appearances LEFT JOIN (SELECT DISTINCT * FROM holidays)
    ON holiday_date = deadline_at::DATE AND calendar_code = 'US-CA'
