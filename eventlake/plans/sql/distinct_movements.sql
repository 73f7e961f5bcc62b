SELECT DISTINCT * EXCLUDE (ingestion_timestamp) FROM inventory_logs
