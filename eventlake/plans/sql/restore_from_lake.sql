SELECT table_name, event_id, detail, event_time, min(sent_stamp) AS ingestion_timestamp
FROM (SELECT *, row_time AS event_time FROM ${checked_lake} WHERE storable)
ANTI JOIN ${warehouse_rows} USING (table_name, event_id, detail, event_time)
GROUP BY ALL
