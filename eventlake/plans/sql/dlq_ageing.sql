WITH letters AS (
  SELECT DISTINCT *, timestamp + INTERVAL 168 HOUR AS expiry,
    TIMESTAMPTZ '2026-03-31 18:00:00+00' AS moment
  FROM dead_letters
), states AS (
  SELECT *, CASE
    WHEN ack_time <= moment AND ack_time < expiry THEN 'handled'
    WHEN expiry <= moment THEN 'expired'
    WHEN expiry <= moment + INTERVAL 24 HOUR THEN 'expiring'
    ELSE 'waiting' END AS state,
    CASE state WHEN 'handled' THEN ack_time WHEN 'expired' THEN expiry ELSE moment END AS left_at
  FROM letters
)
SELECT error_type, state, count(*) AS n_letters, min(timestamp) AS oldest,
  avg(greatest(epoch_us(left_at) - epoch_us(timestamp), 0)) / 1e6 AS mean_wait_seconds
FROM states
GROUP BY ALL
