SELECT DISTINCT ON (message_id) * FROM ${checked_feed}
