SELECT order_id, customer_id, order_date, status, total_amount, len(items)::int AS n_items
FROM order_events
WHERE order_date >= TIMESTAMPTZ '2026-03-10 06:00:00+00'
  AND order_date < TIMESTAMPTZ '2026-03-17 06:00:00+00'
