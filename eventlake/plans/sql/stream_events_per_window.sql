SELECT route, window_start, window_end, count(*) AS n_events,
  count(*) FILTER (publish_time >= window_end) AS n_late
FROM (
  SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end
  FROM ${checked_feed}
)
WHERE route <> 'error'
GROUP BY ALL
