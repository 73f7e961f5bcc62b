WITH per_order AS (
  SELECT min(order_date) AS placed,
    min(ingestion_timestamp) FILTER (status = 'shipped') AS shipped,
    min(ingestion_timestamp) FILTER (status = 'delivered') AS delivered,
    count(*) FILTER (status IN ('shipped', 'delivered')) AS late_events
  FROM order_events
  GROUP BY order_id
)
SELECT timezone('UTC', placed)::date AS order_day, count(*) AS n_orders,
  count(shipped) AS n_shipped, count(delivered) AS n_delivered,
  count(*) FILTER (late_events = 0) AS n_unshipped,
  avg((epoch_us(shipped) - epoch_us(placed)) / 3.6e9) AS mean_hours_to_ship,
  avg((epoch_us(delivered) - epoch_us(placed)) / 3.6e9) AS mean_hours_to_deliver
FROM per_order
GROUP BY ALL
