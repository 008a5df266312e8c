-- uses: typed_offers
SELECT unnest(order_refs) AS order_ref, * EXCLUDE (order_refs)
FROM typed_offers
