WITH readings(as_of) AS (
  VALUES (TIMESTAMPTZ '2026-03-24 06:30:00+00'), (TIMESTAMPTZ '2026-03-31 18:00:00+00'),
    (TIMESTAMPTZ '2026-04-05 09:15:00+00')
)
SELECT as_of, 'orders_daily_summary' AS dashboard, timezone('UTC', order_date)::date AS order_day,
  count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
  sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value,
  count(*) FILTER (status = 'pending') AS pending_orders,
  count(*) FILTER (status = 'shipped') AS shipped_orders,
  count(*) FILTER (status = 'delivered') AS delivered_orders
FROM order_events JOIN readings
  ON coalesce(ingestion_timestamp <= as_of, true) AND order_date >= as_of - INTERVAL 720 HOUR
GROUP BY ALL
UNION ALL BY NAME
SELECT as_of, 'inventory_low_stock' AS dashboard, product_id, warehouse_id,
  sum(quantity_change)::bigint AS net_quantity_change, count(*) AS transaction_count,
  max(timestamp) AS last_update
FROM inventory_logs JOIN readings
  ON coalesce(ingestion_timestamp <= as_of, true) AND timestamp >= as_of - INTERVAL 168 HOUR
GROUP BY ALL
HAVING net_quantity_change < 0
UNION ALL BY NAME
SELECT as_of, 'user_engagement' AS dashboard, timezone('UTC', timestamp)::date AS activity_day,
  activity_type, metadata.platform, count(DISTINCT user_id) AS unique_users,
  count(*) AS total_events
FROM user_activity JOIN readings
  ON coalesce(ingestion_timestamp <= as_of, true) AND timestamp >= as_of - INTERVAL 168 HOUR
GROUP BY ALL
