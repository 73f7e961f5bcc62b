SELECT table_name, event_day AS partition_day, event_day < DATE '2026-03-31' - 45 AS expired,
  count(*) AS n_before, count(*) FILTER (event_day >= DATE '2026-03-31' - 45) AS n_after
FROM ${warehouse_rows}
GROUP BY ALL
