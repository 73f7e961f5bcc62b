WITH letters AS (SELECT DISTINCT letter_id, timestamp, raw_data FROM dead_letters),
repairs AS (
  WITH raw AS (SELECT letter_id, timestamp, raw_data AS text FROM letters)
  SELECT letter_id, timestamp, text, m,
    list_transform(['timestamp', 'order_date'], lambda f:
      CASE WHEN json_type(m -> f) IN ('BIGINT', 'UBIGINT')
        AND try_cast(m ->> f AS bigint) BETWEEN 1 AND 4102444800
      THEN format(',"{}":"{}"', f, make_timestamp((m ->> f)::bigint * 1000000)) END)
    || list_transform(
      [(',"event_type":', m -> 'event_type', ''), (',"status":', m -> 'status', ''),
       (',"reason":', m -> 'reason', ''), (',"activity_type":', m -> 'activity_type', ''),
       (',"metadata":{"session_id":' || coalesce(meta -> 'session_id', 'null') || ',"platform":',
        platform, '}')],
      lambda part: CASE WHEN json_type(part[2]) = 'VARCHAR' THEN part[1] || to_json(translate(
        trim(part[2] ->> '$', ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        || part[3] END) AS members
  FROM ${checked_text}
), outcomes AS (
  WITH raw AS (
    SELECT letter_id, timestamp,
      if(m IS NULL, text,
         concat(regexp_replace(text, '}\s*$', ''), array_to_string(members, ''), '}')) AS text
    FROM repairs
  )
  SELECT * FROM ${checked_text}
)
SELECT * FROM outcomes
