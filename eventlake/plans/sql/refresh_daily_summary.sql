SELECT timezone('UTC', order_date)::date AS order_day,
  count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
  sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value,
  count(*) FILTER (status = 'pending') AS pending_orders,
  count(*) FILTER (status = 'shipped') AS shipped_orders,
  count(*) FILTER (status = 'delivered') AS delivered_orders,
  count(*) FILTER (ingestion_timestamp >= TIMESTAMPTZ '2026-03-30 00:00:00+00') > 0 AS refreshed
FROM order_events
GROUP BY ALL
