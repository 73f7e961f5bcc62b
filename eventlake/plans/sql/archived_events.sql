SELECT route, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, event_id,
  list_sort(list_distinct(
    json_keys(m) || ['ingestion_timestamp', '_event_type', '_processing_timestamp'])) AS field_names
FROM ${checked_feed}
WHERE route <> 'error'
