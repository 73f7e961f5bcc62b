WITH written AS (
  SELECT unnest(CASE
    WHEN route = 'error' THEN ['dead_letters']
    ELSE ['lake_' || route, if(storable, table_name, 'rejects')] END) AS sink
  FROM ${checked_feed}
)
SELECT sink, count(written.sink) AS n_rows
FROM unnest(['orders', 'inventory_logs', 'user_activity', 'rejects', 'dead_letters',
             'lake_order', 'lake_inventory', 'lake_user_activity']) AS sinks(sink)
LEFT JOIN written USING (sink)
GROUP BY sink
