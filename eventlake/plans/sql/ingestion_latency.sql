WITH days AS (
  SELECT table_name, timezone('UTC', ingestion_timestamp)::date AS ingestion_day,
    count(*) AS n_rows, count(*) FILTER (ingestion_timestamp < event_time) AS n_negative,
    list_sort(list(epoch_us(ingestion_timestamp) - epoch_us(event_time))) AS latencies
  FROM ${warehouse_rows}
  WHERE ingestion_timestamp IS NOT NULL AND (table_name <> 'orders' OR detail = 'pending')
  GROUP BY ALL
)
SELECT * EXCLUDE (latencies), latencies[(50 * n_rows + 99) // 100] AS p50_us,
  latencies[(95 * n_rows + 99) // 100] AS p95_us, latencies[(99 * n_rows + 99) // 100] AS p99_us,
  latencies[n_rows] AS max_us
FROM days
