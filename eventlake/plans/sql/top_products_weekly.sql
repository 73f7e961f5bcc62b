WITH weekly AS (
  SELECT date_trunc('week', timezone('UTC', order_date))::date AS week_start, product_id,
    sum(quantity)::bigint AS units, sum(quantity * coalesce(price, 0)) AS revenue,
    count(DISTINCT order_id) AS n_orders
  FROM (SELECT DISTINCT * EXCLUDE (customer_id) FROM ${order_items} WHERE quantity IS NOT NULL)
  GROUP BY ALL
)
SELECT week_start,
  (row_number() OVER (PARTITION BY week_start ORDER BY units DESC, product_id))::int AS sales_rank,
  product_id, units, revenue, n_orders
FROM weekly
QUALIFY sales_rank <= 10
