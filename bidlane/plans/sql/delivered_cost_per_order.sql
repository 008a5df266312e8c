-- uses: all_lines
WITH shares AS (
    SELECT
        *, CASE WHEN carrier_id IS NOT NULL THEN sum(feet) OVER (PARTITION BY carrier_id, created_at) END AS total_feet
    FROM all_lines
    WHERE delivered AND given_hours >= 0 AND remaining_hours >= 0
)
SELECT
    order_ref,
    count(*) AS delivered_lines,
    count(*) FILTER (offer_type = 'pool') AS pool_lines,
    sum(CASE offer_type
        WHEN 'pool' THEN rate_usd * feet / nullif(total_feet, 0) WHEN 'quote' THEN rate_usd ELSE 0 * abs(rate_usd)
    END) AS cost,
    max(created_at) AS last_offer_at
FROM shares
GROUP BY order_ref
