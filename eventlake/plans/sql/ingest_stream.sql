SELECT message_id, route FROM ${checked_feed}
