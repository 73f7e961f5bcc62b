SELECT publish_minute AS window_start, table_name, count(*) AS n_inserts,
  count(bad_field) AS n_failed, n_failed > 0 AS breach
FROM ${checked_feed}
WHERE route <> 'error'
GROUP BY publish_minute, table_name
