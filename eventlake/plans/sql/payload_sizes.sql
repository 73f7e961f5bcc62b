SELECT publish_hour, route, count(*) AS n_messages, sum(size)::bigint AS total_bytes,
  min(size) AS min_bytes,
  list_sort(list(size))[(50 * count(*) + 99) // 100] AS p50_bytes,
  list_sort(list(size))[(99 * count(*) + 99) // 100] AS p99_bytes,
  max(size) AS max_bytes, first(message_id ORDER BY size DESC, message_id) AS largest_message_id
FROM (SELECT *, octet_length(data) AS size FROM ${checked_messages})
GROUP BY publish_hour, route
