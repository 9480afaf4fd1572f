-- One row per user: names and gender of the first play, level of the last play.
WITH p AS (
  SELECT CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level,
         ts, sessionId, itemInSession, file_name, line_no
  FROM listen_events
  WHERE page = 'NextSong' AND regexp_full_match(userId, '[+-]?[0-9]+')
)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY user_id
        ORDER BY ts, sessionId, itemInSession, file_name, line_no) = 1) f
JOIN (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY user_id
        ORDER BY ts DESC, sessionId DESC, itemInSession DESC, file_name DESC, line_no DESC) = 1) l
  ON f.user_id = l.user_id
