WITH holders AS (
  SELECT message_id, publish_time, kind AS event_type, unnest(
    [{parent: '', holder: m}, {parent: 'metadata', holder: meta},
     {parent: 'shipping_address', holder: address}]
    || list_transform(sent_items, lambda item: {parent: 'items', holder: item}), recursive := true)
  FROM ${checked_messages}
  WHERE kind IN ('order', 'inventory', 'user_activity')
), members AS (
  SELECT *, json_keys(holder) AS names, json_extract(holder, '$.*') AS contents,
    unnest(list_distinct(json_keys(holder))) AS field
  FROM holders
)
SELECT event_type, parent, field,
  MAP {'OBJECT': 'object', 'ARRAY': 'array', 'VARCHAR': 'string', 'BIGINT': 'number',
       'UBIGINT': 'number', 'DOUBLE': 'number', 'BOOLEAN': 'boolean', 'NULL': 'null'
      }[json_type(contents[list_position(names, field)])] AS json_type,
  count(DISTINCT message_id) AS n_messages,
  min(publish_time) AS first_seen, max(publish_time) AS last_seen,
  list_contains(CASE event_type || '/' || parent
    WHEN 'order/' THEN ['event_type', 'order_id', 'customer_id', 'order_date', 'status',
      'total_amount', 'items', 'shipping_address', 'ingestion_timestamp']
    WHEN 'order/items' THEN ['product_id', 'product_name', 'quantity', 'price']
    WHEN 'order/shipping_address' THEN ['street', 'city', 'country']
    WHEN 'inventory/' THEN ['event_type', 'inventory_id', 'product_id', 'warehouse_id',
      'quantity_change', 'reason', 'timestamp', 'ingestion_timestamp']
    WHEN 'user_activity/' THEN ['event_type', 'user_id', 'activity_type', 'ip_address',
      'user_agent', 'timestamp', 'metadata', 'ingestion_timestamp']
    WHEN 'user_activity/metadata' THEN ['session_id', 'platform']
    ELSE [] END, field) AS declared
FROM members
GROUP BY ALL
