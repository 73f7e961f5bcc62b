WITH raw AS (SELECT *, try(decode(data)) AS text FROM bus_messages)
SELECT *, coalesce(read_time, publish_time) AS event_time,
  time_bucket(INTERVAL 1 MINUTE, publish_time) AS publish_minute,
  time_bucket(INTERVAL 1 HOUR, publish_time) AS publish_hour
FROM ${checked_text}
