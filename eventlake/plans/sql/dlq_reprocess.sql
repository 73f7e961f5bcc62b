SELECT letter_id, route, route <> 'error' AS recovered,
  if(route <> 'error', coalesce(read_time, timestamp), NULL) AS event_time
FROM ${repaired_letters}
