SELECT publish_minute AS window_start, count(*) AS n_messages,
  count(*) FILTER (route = 'error') AS n_errors, n_errors > 10 AS breach
FROM ${checked_feed}
GROUP BY publish_minute
