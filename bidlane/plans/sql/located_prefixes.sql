-- uses: order_mentions, zone_centroids
SELECT prefix, zip3, x, y
FROM (SELECT DISTINCT unnest([origin_zip, destination_zip]) AS prefix FROM order_mentions)
JOIN zone_centroids ON zip3 = lpad(trim(prefix, ' '), 3, '0')
WHERE continental AND regexp_full_match(prefix, ' *[0-9]{1,3} *')
