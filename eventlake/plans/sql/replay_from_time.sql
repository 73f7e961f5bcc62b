SELECT publish_hour, route, count(*) AS n_messages,
  min(publish_time) AS first_published, max(publish_time) AS last_published
FROM ${checked_messages}
WHERE publish_time >= TIMESTAMPTZ '2026-04-01 06:30:00+00'
GROUP BY ALL
