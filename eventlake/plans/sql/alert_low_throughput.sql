WITH placed AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, publish_time) AS window_start, message_id
  FROM ${checked_feed}
  WHERE route = 'order'
)
SELECT window_start, count(message_id) AS n_orders, count(message_id) < 1 AS breach
FROM range(TIMESTAMPTZ '2026-03-31 18:00:00+00', TIMESTAMPTZ '2026-04-01 18:00:00+00',
           INTERVAL 5 MINUTE) AS windows(window_start)
LEFT JOIN placed USING (window_start)
GROUP BY window_start
