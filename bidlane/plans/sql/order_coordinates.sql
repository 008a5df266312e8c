-- uses: order_mentions, located_prefixes
SELECT
    order_ref, origin.zip3 AS origin_zone, destination.zip3 AS destination_zone,
    origin.x AS origin_x, origin.y AS origin_y, destination.x AS destination_x, destination.y AS destination_y
FROM order_mentions
JOIN located_prefixes origin ON origin.prefix = origin_zip
JOIN located_prefixes destination ON destination.prefix = destination_zip
