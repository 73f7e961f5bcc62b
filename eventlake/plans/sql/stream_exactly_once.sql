SELECT message_id, publish_time, route FROM ${checked_messages}
