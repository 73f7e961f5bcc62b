SELECT message_id, route, event_time, time_source FROM ${checked_messages} WHERE route <> 'error'
