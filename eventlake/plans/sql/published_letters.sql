SELECT message_id, error_type, error_message, data AS raw_value, text AS raw_data,
  left(text, 100) AS raw_preview
FROM ${checked_feed}
WHERE route = 'error'
