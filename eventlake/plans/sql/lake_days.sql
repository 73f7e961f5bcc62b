WITH named AS (
  SELECT *, regexp_extract(file_name,
    '^output/(order|inventory|user_activity)/data-(\d{8}T\d{4})-[^/]*\.jsonl$',
    ['route', 'start']) AS part
  FROM lake_lines
)
SELECT part.route, try_strptime(part.start, '%Y%m%dT%H%M')::date AS window_day,
  window_day < DATE '2026-03-31' AS closed, count(DISTINCT file_name) AS n_files_before,
  count(*) AS n_lines, sum(strlen(line))::bigint AS n_bytes
FROM named
WHERE window_day IS NOT NULL
GROUP BY part.route, window_day
