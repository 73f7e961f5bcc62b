WITH errors AS (
  SELECT publish_minute, producer FROM ${checked_feed} WHERE route = 'error'
), breaches AS (
  SELECT publish_minute, count(*) AS n,
    epoch(publish_minute) - epoch(lag(publish_minute) OVER (ORDER BY publish_minute)) - 60 AS quiet
  FROM errors
  GROUP BY publish_minute
  HAVING count(*) > 10
), numbered AS (
  SELECT *, count(*) FILTER (quiet >= 1800) OVER (ORDER BY publish_minute) AS incident
  FROM breaches
), culprits AS (
  SELECT incident, producer
  FROM numbered JOIN errors USING (publish_minute)
  WHERE producer IS NOT NULL
  GROUP BY incident, producer
  QUALIFY row_number() OVER (PARTITION BY incident ORDER BY count(*) DESC, producer) = 1
)
SELECT min(publish_minute) AS started_at, max(publish_minute) + INTERVAL 1 MINUTE AS ended_at,
  count(*) AS n_minutes, sum(n)::bigint AS n_errors, max(n) AS peak_errors,
  min(producer) AS top_producer
FROM numbered LEFT JOIN culprits USING (incident)
GROUP BY incident
