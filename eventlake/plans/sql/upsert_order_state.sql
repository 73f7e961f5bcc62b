SELECT * FROM (
  SELECT order_id, status, customer_id, order_date, total_amount, ingestion_timestamp AS arrived_at
  FROM order_events
  UNION ALL
  SELECT event_id, detail, m ->> 'customer_id', row_time, numbers[1].amount, publish_time
  FROM ${checked_feed}
  WHERE storable AND route = 'order'
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
  list_position(['pending', 'processing', 'shipped', 'delivered'], status) DESC NULLS LAST,
  arrived_at DESC NULLS LAST, total_amount DESC, order_date DESC, customer_id DESC, status DESC) = 1
