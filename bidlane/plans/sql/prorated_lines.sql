-- uses: all_lines
SELECT
    *,
    CASE WHEN carrier_id IS NOT NULL THEN sum(feet) OVER (PARTITION BY carrier_id, created_at) END AS total_feet,
    CASE offer_type
        WHEN 'pool' THEN rate_usd * feet / nullif(total_feet, 0) WHEN 'quote' THEN rate_usd ELSE 0 * abs(rate_usd)
    END AS rate
FROM all_lines
WHERE given_hours >= 0 AND remaining_hours >= 0
