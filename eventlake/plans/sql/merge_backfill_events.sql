SELECT table_name, event_id, detail, event_time, count(*) AS n_lines
FROM (SELECT *, row_time AS event_time FROM ${checked_archive} WHERE storable)
ANTI JOIN ${warehouse_rows} USING (table_name, event_id, detail, event_time)
GROUP BY ALL
