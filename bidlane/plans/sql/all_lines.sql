-- uses: offer_mentions, order_mentions
SELECT
    *,
    floor(date_diff('second', ordered_at, deadline_at) / 3600)::BIGINT AS given_hours,
    floor(date_diff('second', created_at, deadline_at) / 3600)::BIGINT AS remaining_hours
FROM offer_mentions JOIN order_mentions USING (order_ref)
