SELECT user_id, max(timestamp) AS last_seen,
  (SELECT count(DISTINCT order_id) FROM order_events
   WHERE customer_id = user_id AND order_date < TIMESTAMPTZ '2026-03-24 00:00:00+00') AS n_orders
FROM user_activity
WHERE timestamp < TIMESTAMPTZ '2026-03-24 00:00:00+00'
GROUP BY user_id
