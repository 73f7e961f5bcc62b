SELECT table_name, event_day AS partition_day, count(*) AS n_rows
FROM (
  SELECT table_name, event_day FROM ${warehouse_rows}
  UNION ALL
  SELECT table_name, timezone('UTC', row_time)::date FROM ${checked_feed} WHERE storable
)
GROUP BY ALL
