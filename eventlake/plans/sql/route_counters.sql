SELECT publish_minute AS window_start, count(*) FILTER (route = 'order') AS num_orders,
  count(*) FILTER (route = 'inventory') AS num_inventory,
  count(*) FILTER (route = 'user_activity') AS num_activity,
  count(*) FILTER (route = 'error') AS num_errors,
  count(*) FILTER (route <> 'error' AND time_source = 'fallback') AS num_time_fallbacks
FROM ${checked_feed}
GROUP BY ALL
