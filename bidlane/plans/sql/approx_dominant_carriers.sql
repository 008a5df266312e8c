SELECT carrier_id, count(*) AS approx_offers, (sum(approx_offers) OVER ())::BIGINT AS total_offers
FROM freight_offers
WHERE carrier_id IS NOT NULL
GROUP BY carrier_id
QUALIFY 200 * approx_offers >= total_offers
