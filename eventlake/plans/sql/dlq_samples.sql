SELECT error_type,
  (row_number() OVER (PARTITION BY error_type ORDER BY timestamp DESC, letter_id DESC))::int
    AS sample_rank,
  letter_id, timestamp, error_message, left(raw_data, 100) AS raw_preview,
  length(raw_data) AS raw_length
FROM (SELECT DISTINCT * FROM dead_letters WHERE ack_time IS NULL)
QUALIFY sample_rank <= 5
