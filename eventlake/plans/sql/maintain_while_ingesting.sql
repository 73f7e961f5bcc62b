WITH at_upkeep AS (
  WITH bus_messages AS (
    FROM main.bus_messages WHERE publish_time < TIMESTAMPTZ '2026-04-01 03:00:00+00'
  ), order_events AS (FROM main.order_events UNION ALL BY NAME FROM ${loaded_orders}),
  inventory_logs AS (FROM main.inventory_logs UNION ALL BY NAME FROM ${loaded_inventory_logs}),
  user_activity AS (FROM main.user_activity UNION ALL BY NAME FROM ${loaded_user_activity})
  SELECT * EXCLUDE (ingestion_timestamp), count(*) AS copies FROM ${warehouse_rows} GROUP BY ALL
), removed AS (
  SELECT table_name, event_day AS partition_day,
    sum(copies) FILTER (event_day < DATE '2026-04-01' - 45) AS expired,
    sum(copies - 1) FILTER (event_day >= DATE '2026-04-01' - 45) AS doubled
  FROM at_upkeep
  GROUP BY table_name, event_day
)
SELECT table_name, partition_day AS event_day, n_rows AS n_followed,
  coalesce(expired, 0)::bigint AS n_expired, coalesce(doubled, 0)::bigint AS n_copies,
  n_rows - n_expired - n_copies AS n_stored
FROM ${rows_after_the_feed} LEFT JOIN removed USING (table_name, partition_day)
