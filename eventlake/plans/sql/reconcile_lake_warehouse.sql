WITH lake AS (
  SELECT DISTINCT table_name, event_id, detail, row_time AS event_time, sent_stamp AS stamp,
    true AS in_lake
  FROM ${checked_lake}
  WHERE storable
), stored AS (
  SELECT DISTINCT table_name, event_id, detail, event_time, ingestion_timestamp AS stamp,
    true AS in_table
  FROM ${warehouse_rows}
)
SELECT table_name, time_bucket(INTERVAL 1 HOUR, stamp) AS ingestion_hour,
  count(*) FILTER (in_lake AND in_table) AS n_both,
  count(*) FILTER (in_table IS NULL) AS n_lake_only,
  count(*) FILTER (in_lake IS NULL) AS n_table_only
FROM lake FULL JOIN stored USING (table_name, event_id, detail, event_time, stamp)
WHERE stamp >= TIMESTAMPTZ '2026-03-25 00:00:00+00'
GROUP BY ALL
