-- Periods of each user on one level.
WITH p AS (
  SELECT CAST(userId AS INTEGER) AS user_id, ts, level,
         row_number() OVER (PARTITION BY CAST(userId AS INTEGER), ts ORDER BY sessionId DESC, itemInSession DESC, file_name DESC, line_no DESC) AS n
  FROM listen_events WHERE page = 'NextSong' AND regexp_full_match(userId, '[+-]?[0-9]+')
), r AS (
  SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts) AS was FROM p WHERE n = 1
)
SELECT user_id, epoch_ms(ts) AS valid_from, epoch_ms(lead(ts) OVER (PARTITION BY user_id ORDER BY ts)) AS valid_to, level
FROM r WHERE was IS DISTINCT FROM level
