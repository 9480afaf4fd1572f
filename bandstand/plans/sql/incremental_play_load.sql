-- The incremental load, after all files, equals the refresh fact on the whole input.
WITH p AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS st FROM listen_events WHERE page = 'NextSong'
)
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.st, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.st AS start_time,
       CASE WHEN regexp_full_match(p.userId, '[+-]?[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id,
       p.level, c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN song_files c
  ON p.song = c.title AND p.artist = c.artist_name
 AND CAST(round(p.length) AS DECIMAL(18,0)) = CAST(round(c.duration) AS DECIMAL(18,0))
