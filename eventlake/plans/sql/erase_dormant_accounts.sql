WITH dormant AS (
  SELECT account_id, max(time) AS last_seen, count(*) FILTER (NOT ordered) AS n_activity_rows,
    count(*) FILTER (ordered) AS n_order_rows
  FROM (
    SELECT user_id AS account_id, timestamp AS time, false AS ordered FROM user_activity
    UNION ALL
    SELECT customer_id, order_date, true FROM order_events
  )
  WHERE account_id <> ''
  GROUP BY account_id
  HAVING last_seen < TIMESTAMPTZ '2026-03-01 00:00:00+00'
), texts AS (
  SELECT 'lake' AS store, line AS text FROM lake_lines
  UNION ALL
  SELECT 'archive', line FROM archive_lines
  UNION ALL
  SELECT 'letters', any_value(raw_data) FROM dead_letters GROUP BY letter_id
), pieces AS (
  SELECT store, unnest(list_distinct(string_split_regex(text, '[''"\\]'))) AS account_id FROM texts
)
SELECT dormant.*, count(*) FILTER (store = 'lake') AS n_lake_lines,
  count(*) FILTER (store = 'archive') AS n_archive_lines,
  count(*) FILTER (store = 'letters') AS n_letters
FROM dormant LEFT JOIN pieces USING (account_id)
GROUP BY ALL
