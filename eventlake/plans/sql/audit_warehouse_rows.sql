WITH per_table AS (
  SELECT 'orders' AS table_name, count(*) AS n_rows, MAP {
    'unstamped': count(*) FILTER (ingestion_timestamp IS NULL),
    'future_time': count(*) FILTER (order_date > ingestion_timestamp),
    'null_field': count(*) FILTER (
      (shipping_address.street || shipping_address.city || shipping_address.country) IS NULL
      OR len(list_filter(items,
        lambda i: (i.product_id || i.product_name || i.quantity || i.price) IS NULL)) > 0),
    'total_mismatch': count(*) FILTER (
      list_count(amounts) = len(amounts)
      AND abs(total_amount - coalesce(list_sum(amounts), 0)) > 0.005)} AS failures
  FROM (SELECT *, list_transform(items, lambda i: i.quantity * i.price) AS amounts FROM order_events)
  UNION ALL
  SELECT 'inventory_logs', count(*), MAP {
    'unstamped': count(*) FILTER (ingestion_timestamp IS NULL),
    'future_time': count(*) FILTER (timestamp > ingestion_timestamp),
    'wrong_sign': count(*) FILTER (
      sign(quantity_change) = MAP {'sale': 1, 'damage': 1, 'restock': -1, 'return': -1}[reason])}
  FROM inventory_logs
  UNION ALL
  SELECT 'user_activity', count(*), MAP {
    'unstamped': count(*) FILTER (ingestion_timestamp IS NULL),
    'future_time': count(*) FILTER (timestamp > ingestion_timestamp),
    'no_session': count(*) - count(nullif(metadata.session_id, ''))}
  FROM user_activity
)
SELECT table_name, unnest(map_keys(failures)) AS check_name, n_rows,
  unnest(map_values(failures)) AS n_failed
FROM per_table
