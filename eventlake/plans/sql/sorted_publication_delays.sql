SELECT route, publish_hour, list_sort(list(epoch_us(publish_time) - epoch_us(event_time))) AS delays
FROM ${checked_feed}
WHERE route <> 'error' AND time_source <> 'fallback'
GROUP BY ALL
