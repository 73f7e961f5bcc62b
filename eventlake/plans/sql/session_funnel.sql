WITH steps AS (
  SELECT user_id, metadata.session_id, activity_type, timestamp,
    min(timestamp) FILTER (activity_type = 'view_product')
      OVER (PARTITION BY user_id, metadata.session_id) AS first_view
  FROM user_activity
  WHERE metadata.session_id <> ''
), marked AS (
  SELECT *, activity_type = 'add_to_cart' AND timestamp >= first_view AS carted,
    EXISTS (SELECT 1 FROM order_events WHERE customer_id = user_id
            AND order_date BETWEEN timestamp AND timestamp + INTERVAL 60 MINUTE) AS order_follows
  FROM steps
), sessions AS (
  SELECT min(timestamp) AS started_at, min(first_view) AS first_view, bool_or(carted) AS has_carted,
    bool_or(carted AND order_follows) AS has_ordered
  FROM marked
  GROUP BY user_id, session_id
)
SELECT timezone('UTC', started_at)::date AS session_day, count(*) AS n_sessions,
  count(first_view) AS n_viewed, count(*) FILTER (has_carted) AS n_carted,
  count(*) FILTER (has_ordered) AS n_ordered
FROM sessions
GROUP BY ALL
