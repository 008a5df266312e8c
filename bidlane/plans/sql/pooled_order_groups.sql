-- uses: typed_offers
WITH RECURSIVE spokes AS (
    SELECT order_refs[1] AS hub, unnest(order_refs) AS order_ref FROM typed_offers WHERE offer_type = 'pool'
), links AS (
    SELECT hub AS near, order_ref AS far FROM spokes UNION SELECT order_ref, hub FROM spokes
), reached AS (
    SELECT near AS order_ref, near AS other FROM links
    UNION
    SELECT order_ref, far FROM reached JOIN links ON other = near
)
SELECT order_ref, min(other) AS group_ref, count(*) AS group_size
FROM reached
GROUP BY order_ref
