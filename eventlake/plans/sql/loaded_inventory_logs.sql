SELECT kind AS event_type, event_id AS inventory_id, m ->> 'product_id' AS product_id,
  m ->> 'warehouse_id' AS warehouse_id, numbers[2].whole AS quantity_change, detail AS reason,
  row_time AS timestamp, timezone('UTC', row_time)::date AS event_day
FROM ${checked_feed}
WHERE storable AND route = 'inventory'
