SELECT message_id, table_name, bad_field FROM ${checked_messages} WHERE bad_field IS NOT NULL
