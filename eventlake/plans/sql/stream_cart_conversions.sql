SELECT user_id, carted_at, order_id, order_date, order_id IS NULL AS abandoned
FROM (
  SELECT DISTINCT user_id, timestamp AS carted_at FROM user_activity
  WHERE activity_type = 'add_to_cart'
)
LEFT JOIN order_events
  ON customer_id = user_id AND order_date BETWEEN carted_at AND carted_at + INTERVAL 60 MINUTE
QUALIFY row_number() OVER (PARTITION BY user_id, carted_at ORDER BY order_date, order_id) = 1
