SELECT
    * EXCLUDE (reference_number, created_on_hq, rate_usd, load_delivered_from_offer),
    regexp_extract_all(reference_number, '"([^"]*)"', 1) AS order_refs,
    CASE WHEN strftime(try_cast(created_on_hq AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = created_on_hq
        THEN try_cast(created_on_hq AS TIMESTAMP) END AS created_at,
    CASE WHEN isfinite(rate_usd) THEN rate_usd END AS rate_usd,
    load_delivered_from_offer AS delivered
FROM freight_offers
