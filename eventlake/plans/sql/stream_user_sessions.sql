WITH pauses AS (
  SELECT *, epoch_us(timestamp) - lag(epoch_us(timestamp))
    OVER (PARTITION BY user_id ORDER BY timestamp) > 1800000000 AS after_pause
  FROM user_activity
), numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit
  FROM pauses
)
SELECT user_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS n_events,
  count(*) FILTER (activity_type = 'view_product') AS n_views,
  count(*) FILTER (activity_type = 'add_to_cart') AS n_cart_adds
FROM numbered
GROUP BY user_id, visit
