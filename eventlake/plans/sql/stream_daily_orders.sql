SELECT timezone('UTC', order_date)::date AS order_day, count(*) AS n_rows,
  sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value,
  count(*) FILTER (status = 'pending') AS pending_orders,
  count(*) FILTER (status = 'shipped') AS shipped_orders,
  count(*) FILTER (status = 'delivered') AS delivered_orders
FROM order_events
WHERE order_date >= TIMESTAMPTZ '2026-03-01 18:00:00+00'
GROUP BY ALL
