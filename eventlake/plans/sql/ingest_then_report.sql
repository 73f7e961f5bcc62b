SELECT timezone('UTC', order_date)::date AS order_day,
  count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
  sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value,
  count(*) FILTER (status = 'pending') AS pending_orders,
  count(*) FILTER (status = 'shipped') AS shipped_orders,
  count(*) FILTER (status = 'delivered') AS delivered_orders,
  count(is_new) AS n_new_rows
FROM (
  SELECT * FROM order_events
  UNION ALL BY NAME
  SELECT * EXCLUDE (order_day), true AS is_new FROM ${loaded_orders}
)
WHERE order_date >= TIMESTAMPTZ '2026-03-02 18:00:00+00'
GROUP BY ALL
