SELECT event_id, feed, user_id, lower(trim(action)) AS action, event_ts, received_at FROM product_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
