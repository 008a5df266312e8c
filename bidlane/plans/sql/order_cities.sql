-- uses: order_mentions, places
SELECT order_ref, origin_zip, destination_zip, origin.city AS origin_city, destination.city AS destination_city
FROM order_mentions
LEFT JOIN places origin ON origin.prefix = origin_zip
LEFT JOIN places destination ON destination.prefix = destination_zip
