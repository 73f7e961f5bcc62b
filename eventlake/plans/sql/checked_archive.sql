WITH raw AS (
  SELECT file_name, line AS text FROM archive_lines
  WHERE regexp_full_match(file_name, 'data/[^/]*\.json')
)
SELECT * FROM ${checked_text}
