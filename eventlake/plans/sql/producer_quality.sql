SELECT producer, publish_hour, count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages,
  count(DISTINCT data) AS n_payloads,
  count(DISTINCT message_id) FILTER (route = 'error') AS n_invalid,
  count(DISTINCT message_id) FILTER (bad_field IS NOT NULL) AS n_unfit,
  n_invalid / n_messages AS invalid_share
FROM ${checked_feed}
GROUP BY producer, publish_hour
