WITH seen AS (
  SELECT account_id, min(time) AS first_seen, max(time) AS last_seen
  FROM (
    SELECT user_id AS account_id, timestamp AS time FROM user_activity
    UNION ALL
    SELECT customer_id, order_date FROM order_events
  )
  GROUP BY ALL
), visits AS (
  SELECT user_id AS account_id, count(DISTINCT nullif(metadata.session_id, '')) AS n_sessions,
    first(metadata.platform ORDER BY timestamp DESC, metadata.platform)
      FILTER (metadata.platform <> '') AS last_platform
  FROM user_activity
  GROUP BY ALL
), spending AS (
  SELECT customer_id AS account_id, count(*) AS n_orders, sum(total_amount) AS total_spent
  FROM (
    SELECT DISTINCT ON (customer_id, order_id) * FROM order_events
    ORDER BY ingestion_timestamp DESC NULLS LAST, total_amount DESC
  )
  GROUP BY ALL
), favourites AS (
  SELECT customer_id AS account_id, first(product_id ORDER BY n DESC, product_id) AS top_product
  FROM (
    SELECT customer_id, item.product_id, count(DISTINCT order_id) AS n
    FROM (SELECT customer_id, order_id, unnest(items) AS item FROM order_events)
    WHERE item.product_id IS NOT NULL
    GROUP BY ALL
  )
  GROUP BY ALL
)
SELECT account_id, first_seen, last_seen, coalesce(n_sessions, 0) AS n_sessions,
  coalesce(n_orders, 0) AS n_orders, coalesce(total_spent, 0) AS total_spent,
  last_platform, top_product
FROM seen
LEFT JOIN visits USING (account_id)
LEFT JOIN spending USING (account_id)
LEFT JOIN favourites USING (account_id)
