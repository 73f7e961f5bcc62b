SELECT file_name, route, count(*) AS n_lines, count(*) FILTER (storable) AS n_stored
FROM ${checked_archive}
GROUP BY ALL
