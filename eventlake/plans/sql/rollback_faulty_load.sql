WITH raw AS (SELECT file_name, line AS text FROM lake_lines),
stamped AS (
  SELECT table_name AS store, event_day, NULL::varchar AS file_name, ingestion_timestamp AS stamp
  FROM ${warehouse_rows}
  UNION ALL
  SELECT 'lake', NULL, file_name, sent_stamp FROM ${checked_text}
)
SELECT store, event_day, file_name,
  count(*) FILTER (stamp >= TIMESTAMPTZ '2026-03-27 09:30:00+00'
                   AND stamp < TIMESTAMPTZ '2026-03-28 02:00:00+00') AS n_withdrawn,
  count(*) - n_withdrawn AS n_left
FROM stamped
GROUP BY store, event_day, file_name
HAVING n_withdrawn > 0
