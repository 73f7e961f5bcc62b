SELECT *, (sum(net_change) OVER (PARTITION BY product_id, warehouse_id ORDER BY event_day))::bigint
  AS balance
FROM (
  SELECT product_id, warehouse_id, timezone('UTC', timestamp)::date AS event_day,
    sum(if(reason = 'restock', quantity_change, 0))::bigint AS restock_change,
    sum(if(reason = 'sale', quantity_change, 0))::bigint AS sale_change,
    sum(if(reason = 'return', quantity_change, 0))::bigint AS return_change,
    sum(if(reason = 'damage', quantity_change, 0))::bigint AS damage_change,
    sum(quantity_change)::bigint AS net_change
  FROM ${distinct_movements}
  GROUP BY ALL
)
