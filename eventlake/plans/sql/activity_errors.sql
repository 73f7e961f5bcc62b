SELECT message_id, error_type, error_message FROM ${checked_messages}
WHERE error_stage = 'user_activity'
