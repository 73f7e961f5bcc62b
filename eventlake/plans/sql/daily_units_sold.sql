SELECT product_id, timezone('UTC', timestamp)::date AS day, -sum(quantity_change)::bigint AS units
FROM ${distinct_movements}
WHERE reason = 'sale' AND quantity_change BETWEEN -500 AND -1
GROUP BY ALL
