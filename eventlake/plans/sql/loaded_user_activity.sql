SELECT kind AS event_type, event_id AS user_id, detail AS activity_type,
  m ->> 'ip_address' AS ip_address, m ->> 'user_agent' AS user_agent, row_time AS timestamp,
  CASE WHEN json_type(meta) = 'OBJECT'
    THEN {session_id: meta ->> 'session_id', platform: meta ->> 'platform'} END AS metadata,
  timezone('UTC', row_time)::date AS event_day
FROM ${checked_feed}
WHERE storable AND route = 'user_activity'
