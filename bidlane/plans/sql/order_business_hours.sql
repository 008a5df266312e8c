-- uses: order_mentions, working_hours
SELECT order_ref, ordered_at, deadline_at, business_hours
FROM order_mentions LEFT JOIN working_hours USING (ordered_at, deadline_at)
