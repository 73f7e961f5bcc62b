SELECT table_name, event_day, sum(copies)::bigint AS n_before, count(*) AS n_after,
  count(*) FILTER (stamp IS NULL) AS n_unstamped, max(stamp) AS last_ingested
FROM (
  SELECT * EXCLUDE (ingestion_timestamp), count(*) AS copies, min(ingestion_timestamp) AS stamp
  FROM ${warehouse_rows}
  GROUP BY ALL
)
GROUP BY ALL
