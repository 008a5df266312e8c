-- uses: all_lines, places
WITH named AS (
    SELECT all_lines.*, origin.city AS origin_city, destination.city AS destination_city
    FROM all_lines
    LEFT JOIN places origin ON origin.prefix = origin_zip
    LEFT JOIN places destination ON destination.prefix = destination_zip
    WHERE remaining_hours >= 0
), lanes AS (
    SELECT origin_city, destination_city, first(miles ORDER BY created_at DESC, miles DESC) AS lane_miles
    FROM named
    WHERE miles IS NOT NULL
    GROUP BY ALL
)
SELECT
    named.* REPLACE (coalesce(miles, lane_miles, CASE WHEN origin_city = destination_city THEN 10 END) AS miles),
    CASE
        WHEN named.miles IS NOT NULL THEN 'given'
        WHEN lane_miles IS NOT NULL THEN 'lane'
        WHEN origin_city = destination_city THEN 'same_city'
        ELSE 'unknown'
    END AS miles_source
FROM named LEFT JOIN lanes USING (origin_city, destination_city)
