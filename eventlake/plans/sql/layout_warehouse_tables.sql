SELECT table_name, event_day AS partition_day, count(*) AS n_rows,
  min(event_time) AS first_time, max(event_time) AS last_time,
  min(lookup_key) AS min_key, max(lookup_key) AS max_key
FROM ${warehouse_rows}
GROUP BY ALL
