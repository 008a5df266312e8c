SELECT
    coalesce(zip3, postal_prefix) AS prefix,
    coalesce(city_name || ' ' || state_code, place_name || ' ' || province_name) AS city
FROM us_places FULL JOIN ca_places ON zip3 = postal_prefix
