WITH waits AS (
  SELECT DISTINCT letter_id, epoch_us(timestamp) AS begins,
    epoch_us(least(ack_time, timestamp + INTERVAL 168 HOUR)) AS ends
  FROM dead_letters
), minutes AS (
  SELECT window_start, epoch_us(window_start) AS opens, opens + 60000000 AS closes
  FROM range(TIMESTAMPTZ '2026-03-21 18:00:00+00', TIMESTAMPTZ '2026-03-31 18:00:00+00',
             INTERVAL 1 MINUTE) AS windows(window_start)
), means AS (
  SELECT window_start,
    sum(if(begins < ends, least(ends, closes) - greatest(begins, opens), 0)) / 6e7 AS mean_backlog
  FROM minutes LEFT JOIN waits ON begins < closes AND ends > opens
  GROUP BY window_start
)
SELECT *, mean_backlog > 100 AS breach,
  count(*) FILTER (mean_backlog > 100) OVER (ORDER BY window_start ROWS 4 PRECEDING) = 5 AS firing
FROM means
