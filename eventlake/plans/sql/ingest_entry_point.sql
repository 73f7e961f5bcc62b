SELECT run_mode, route, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
  count(*) AS n_events
FROM (
  SELECT 'stream' AS run_mode, route, event_time FROM ${checked_feed}
  UNION ALL
  SELECT 'backfill', route, coalesce(read_time, TIMESTAMPTZ '2026-04-02 00:00:00+00')
  FROM ${checked_archive}
)
WHERE route <> 'error'
GROUP BY ALL
