WITH policies(policy, severity, length, quiet) AS (
  VALUES ('alert_error_rate', 'critical', 60, 1800), ('alert_low_throughput', 'warning', 300, 3600),
    ('alert_dlq_backlog', 'warning', 60, 7200), ('alert_insert_errors', 'critical', 60, 1800)
), firing AS (
  SELECT 'alert_error_rate' AS policy, window_start, n_errors::double AS value
  FROM ${alert_error_rate} WHERE n_errors > 5
  UNION ALL
  SELECT 'alert_low_throughput', window_start, n_orders
  FROM ${alert_low_throughput} WHERE n_orders < 2
  UNION ALL
  SELECT 'alert_dlq_backlog', window_start, mean_backlog FROM ${alert_dlq_backlog}
  QUALIFY count(*) FILTER (mean_backlog > 50) OVER (ORDER BY window_start ROWS 4 PRECEDING) = 5
  UNION ALL
  SELECT 'alert_insert_errors', window_start, sum(n_failed) FROM ${alert_insert_errors}
  GROUP BY window_start HAVING sum(n_failed) > 0
), timed AS (
  SELECT *, window_start + to_seconds(length) AS ends, ends + to_seconds(quiet) AS calm_at
  FROM firing JOIN policies USING (policy)
), openings AS (
  SELECT policy, ends AS opened_at FROM timed AS later
  WHERE NOT EXISTS (
    FROM timed WHERE policy = later.policy AND ends < later.ends AND calm_at > later.window_start
  )
)
SELECT timed.policy, opened_at, max(calm_at) AS closes_at, severity, count(*) AS n_windows,
  if(timed.policy = 'alert_low_throughput', min(value), max(value)) AS worst_value
FROM timed ASOF JOIN openings ON timed.policy = openings.policy AND ends >= opened_at
GROUP BY timed.policy, opened_at, severity
