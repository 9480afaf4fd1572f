-- Listeners of each starting week who play again in later weeks.
WITH weeks AS (
  SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week_start
  FROM listen_events WHERE page = 'NextSong' AND regexp_full_match(userId, '[+-]?[0-9]+')
),
cohorts AS (SELECT *, min(week_start) OVER (PARTITION BY user_id) AS cohort_week FROM weeks),
counted AS (SELECT cohort_week, week_start, count(*) AS listeners FROM cohorts GROUP BY ALL)
SELECT c.cohort_week, c.week_start, s.listeners AS cohort_size, c.listeners, c.listeners / s.listeners AS retention
FROM counted c JOIN counted s ON s.cohort_week = c.cohort_week AND s.week_start = s.cohort_week
