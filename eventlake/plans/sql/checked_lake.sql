WITH raw AS (SELECT line AS text FROM lake_lines)
SELECT * FROM ${checked_text}
