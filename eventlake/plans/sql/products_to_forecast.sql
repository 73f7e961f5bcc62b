SELECT product_id, DATE '2026-03-24' + unnest(range(7))::int AS forecast_day, units_28d
FROM (
  SELECT product_id, sum(units)::bigint AS units_28d
  FROM ${daily_units_sold}
  WHERE day BETWEEN DATE '2026-03-24' - 28 AND DATE '2026-03-23'
  GROUP BY product_id
)
