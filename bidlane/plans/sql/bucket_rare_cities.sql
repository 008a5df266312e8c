-- uses: order_cities
SELECT
    order_ref, origin_city, destination_city,
    CASE WHEN origin_city IS NULL OR 200 * count(*) OVER (PARTITION BY origin_city) >= count(*) OVER ()
        THEN origin_city ELSE 'Other' END AS origin_bucket,
    CASE WHEN destination_city IS NULL OR 200 * count(*) OVER (PARTITION BY destination_city) >= count(*) OVER ()
        THEN destination_city ELSE 'Other' END AS destination_bucket
FROM order_cities
