WITH RECURSIVE seen AS (
  SELECT DISTINCT user_id, metadata.session_id FROM user_activity WHERE metadata.session_id <> ''
), links AS (
  SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM seen a JOIN seen b USING (session_id)
), reachable(user_id, origin) AS (
  SELECT DISTINCT user_id, user_id FROM user_activity
  UNION
  SELECT other, origin FROM reachable JOIN links ON one = user_id WHERE origin < other
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY user_id
