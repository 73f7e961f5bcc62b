WITH named AS (
  SELECT line, regexp_extract(file_name,
    '^output/(order|inventory|user_activity)/data-(\d{8}T\d{4})-[^/]*\.jsonl$',
    ['route', 'start']) AS part
  FROM lake_lines
), raw AS (
  SELECT part.route AS folder, line AS text,
    timezone('UTC', try_strptime(part.start, '%Y%m%dT%H%M')) AS window_start
  FROM named
  WHERE window_start >= TIMESTAMPTZ '2026-03-26 10:17:00+00'
    AND window_start < TIMESTAMPTZ '2026-03-31 13:00:00+00'
), known AS (
  SELECT 'order' AS folder, list(column_name) AS stored FROM (DESCRIBE order_events)
  UNION ALL
  SELECT 'inventory', list(column_name) FROM (DESCRIBE inventory_logs)
  UNION ALL
  SELECT 'user_activity', list(column_name) FROM (DESCRIBE user_activity)
)
SELECT folder AS route, window_start, text AS line,
  list_sort(list_filter(list_distinct(json_keys(m)), lambda name:
    NOT list_contains(stored || ['_event_type', '_processing_timestamp'], name))) AS extra_fields
FROM ${checked_text} JOIN known USING (folder)
