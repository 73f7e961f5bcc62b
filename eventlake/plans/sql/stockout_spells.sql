WITH steps AS (
  SELECT product_id, warehouse_id, timestamp, count(*) AS n, sum(quantity_change) AS change,
    sum(sum(quantity_change)) OVER (PARTITION BY product_id, warehouse_id ORDER BY timestamp)
      AS balance
  FROM ${distinct_movements}
  GROUP BY product_id, warehouse_id, timestamp
), recoveries AS (
  SELECT *, min(timestamp) FILTER (balance >= 0)
    OVER (PARTITION BY product_id, warehouse_id ORDER BY timestamp DESC) AS ended_at
  FROM steps
)
SELECT product_id, warehouse_id, min(timestamp) AS started_at, ended_at,
  min(balance)::bigint AS lowest_balance, sum(n)::bigint AS n_movements
FROM recoveries
WHERE balance < 0
GROUP BY ALL
