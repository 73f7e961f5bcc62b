WITH ordered AS (
  SELECT product_id, sum(quantity)::bigint AS units
  FROM (SELECT DISTINCT order_id, position, product_id, quantity FROM ${order_items})
  WHERE quantity IS NOT NULL
  GROUP BY ALL
), sold AS (
  SELECT product_id, -sum(quantity_change)::bigint AS units
  FROM ${distinct_movements}
  WHERE reason = 'sale'
  GROUP BY ALL
)
SELECT product_id, coalesce(ordered.units, 0) AS ordered_units,
  coalesce(sold.units, 0) AS sold_units, ordered_units - sold_units AS difference
FROM ordered FULL JOIN sold USING (product_id)
