WITH timed AS (
  SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
    (epoch_us(publish_time) - epoch_us(window_start) - 60000000) / 1e6 AS lateness
  FROM ${checked_messages}
  WHERE route <> 'error'
)
SELECT route, CASE
    WHEN time_source = 'fallback' THEN 'no_time' WHEN event_time > publish_time THEN 'future'
    WHEN lateness < 0 THEN 'on_time' WHEN lateness < 60 THEN 'minute'
    WHEN lateness < 3600 THEN 'hour' WHEN lateness < 86400 THEN 'day' ELSE 'older' END AS band,
  count(*) AS n_events, count(DISTINCT window_start) AS n_windows,
  count(*) / sum(count(*)) OVER (PARTITION BY route) AS share
FROM timed
GROUP BY route, band
