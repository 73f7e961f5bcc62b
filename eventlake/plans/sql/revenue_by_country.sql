WITH latest AS (
  SELECT *, nullif(translate(trim(shipping_address.country, ' '),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS country
  FROM order_events
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST,
    total_amount DESC, order_date DESC, country DESC NULLS LAST, customer_id DESC) = 1
)
SELECT timezone('UTC', order_date)::date AS order_day, country, count(*) AS n_orders,
  count(DISTINCT customer_id) AS n_customers, sum(total_amount) AS revenue
FROM latest
GROUP BY ALL
