SELECT product_id, warehouse_id, sum(quantity_change)::bigint AS net_quantity_change,
  count(*) AS transaction_count, max(timestamp) AS last_update
FROM inventory_logs
WHERE timestamp >= TIMESTAMPTZ '2026-03-24 18:00:00+00'
GROUP BY ALL
HAVING net_quantity_change < 0
