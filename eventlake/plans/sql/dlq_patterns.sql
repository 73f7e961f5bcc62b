SELECT error_type,
  regexp_replace(regexp_replace(error_message, '''.*''', '?', 's'), '[0-9]+', '#', 'g') AS pattern,
  count(*) AS n_letters, count(*) FILTER (ack_time IS NULL) AS n_unacked,
  count(DISTINCT raw_data) AS n_payloads, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
  first(letter_id ORDER BY timestamp, letter_id) AS sample_letter_id,
  first(error_message ORDER BY timestamp, letter_id) AS sample_message
FROM (SELECT DISTINCT * FROM dead_letters)
GROUP BY ALL
