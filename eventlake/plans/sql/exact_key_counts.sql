SELECT ordering_key, count(*) AS n_rows, (sum(count(*)) OVER ())::bigint AS total_rows
FROM bus_messages
WHERE ordering_key IS NOT NULL
GROUP BY ordering_key
