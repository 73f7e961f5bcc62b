WITH stamps AS (
  SELECT table_name, ingestion_timestamp AS moment FROM ${warehouse_rows}
  WHERE ingestion_timestamp <= TIMESTAMPTZ '2026-03-31 18:00:00+00'
), names AS (
  SELECT unnest(['orders', 'inventory_logs', 'user_activity']) AS table_name
), moments AS (
  FROM stamps
  UNION
  SELECT table_name, TIMESTAMPTZ '2026-03-31 18:00:00+00' FROM names
  UNION
  SELECT table_name, (SELECT min(moment) FROM stamps) FROM names ANTI JOIN stamps USING (table_name)
)
SELECT table_name, lag(moment) OVER (PARTITION BY table_name ORDER BY moment) AS silent_from,
  moment AS silent_until, (epoch_us(moment) - epoch_us(silent_from)) / 6e7 AS silent_minutes,
  moment = TIMESTAMPTZ '2026-03-31 18:00:00+00' AS ongoing
FROM moments
QUALIFY silent_minutes > 60
