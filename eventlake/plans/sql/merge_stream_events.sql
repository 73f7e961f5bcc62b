WITH stored AS (SELECT table_name, event_id, detail, event_time FROM ${warehouse_rows}),
inserted AS (
  SELECT table_name, event_id, detail, row_time FROM ${checked_feed} WHERE storable
  EXCEPT
  SELECT * FROM stored
)
SELECT table_name, timezone('UTC', event_time)::date AS event_day,
  count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_inserted,
  count(*) AS n_after
FROM (SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM inserted)
GROUP BY ALL
