WITH seen AS (
  SELECT timezone('UTC', timestamp)::date AS day, user_id, count(*) AS n
  FROM user_activity
  GROUP BY ALL
), days AS (SELECT day AS activity_day, sum(n)::bigint AS n_events FROM seen GROUP BY ALL)
SELECT activity_day, n_events,
  count(DISTINCT user_id) FILTER (day = activity_day) AS users_1d,
  count(DISTINCT user_id) FILTER (day > activity_day - 7) AS users_7d,
  count(DISTINCT user_id) AS users_30d
FROM days JOIN seen ON day BETWEEN activity_day - 29 AND activity_day
GROUP BY ALL
