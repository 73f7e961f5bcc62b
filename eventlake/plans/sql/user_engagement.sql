SELECT timezone('UTC', timestamp)::date AS activity_day, activity_type, metadata.platform,
  count(DISTINCT user_id) AS unique_users, count(*) AS total_events
FROM user_activity
WHERE timestamp >= TIMESTAMPTZ '2026-03-24 18:00:00+00'
GROUP BY ALL
