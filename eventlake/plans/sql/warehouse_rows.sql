SELECT *, timezone('UTC', event_time)::date AS event_day FROM (
  SELECT 'orders' AS table_name, order_id AS event_id, status AS detail, order_date AS event_time,
    ingestion_timestamp, customer_id AS lookup_key,
    to_json({a: event_type, b: total_amount, c: items, d: shipping_address}) AS other_columns
  FROM order_events
  UNION ALL
  SELECT 'inventory_logs', inventory_id, reason, timestamp, ingestion_timestamp, warehouse_id,
    to_json({a: event_type, b: product_id, c: quantity_change})
  FROM inventory_logs
  UNION ALL
  SELECT 'user_activity', user_id, activity_type, timestamp, ingestion_timestamp, user_id,
    to_json({a: event_type, b: ip_address, c: user_agent, d: metadata})
  FROM user_activity
)
