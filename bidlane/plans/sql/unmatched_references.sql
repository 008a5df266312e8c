-- uses: offer_mentions, order_mentions
SELECT
    order_ref,
    CASE WHEN placed IS NULL THEN 'no_order' WHEN bids IS NULL THEN 'no_offer' WHEN placed > 1 THEN 'repeated_order' END
        AS problem,
    coalesce(bids, 0) AS offer_mentions,
    coalesce(placed, 0) AS order_mentions
FROM (SELECT order_ref, count(*) AS bids FROM offer_mentions GROUP BY order_ref)
FULL JOIN (SELECT order_ref, count(*) AS placed FROM order_mentions GROUP BY order_ref) USING (order_ref)
WHERE problem IS NOT NULL
