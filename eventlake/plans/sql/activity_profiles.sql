SELECT user_id,
  count(DISTINCT timestamp) FILTER (activity_type = 'login') AS n_login,
  count(DISTINCT timestamp) FILTER (activity_type = 'logout') AS n_logout,
  count(DISTINCT timestamp) FILTER (activity_type = 'view_product') AS n_view,
  count(DISTINCT timestamp) FILTER (activity_type = 'add_to_cart') AS n_add,
  count(DISTINCT timestamp) FILTER (activity_type = 'remove_from_cart') AS n_remove
FROM user_activity
GROUP BY user_id
