-- First-match plays that found both a song and an artist.
SELECT * FROM (
WITH songs AS (
  SELECT song_id, title, artist_id, duration FROM song_files WHERE line_no = 1
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_name, line_no) = 1
), artists AS (
  SELECT artist_id, artist_name AS name FROM song_files WHERE line_no = 1
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_name, line_no) = 1
), m AS (
  SELECT s.title, a.name, s.duration, min(s.song_id || chr(1) || s.artist_id) AS best
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id
  GROUP BY 1, 2, 3
), p AS (
  SELECT * FROM listen_events WHERE page = 'NextSong'
)
SELECT row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession, p.file_name, p.line_no) AS songplay_id,
       make_timestamp(p.ts * 1000) AS start_time,
       CASE WHEN regexp_full_match(p.userId, '[+-]?[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id,
       p.level,
       split_part(m.best, chr(1), 1) AS song_id,
       split_part(m.best, chr(1), 2) AS artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN m ON p.song = m.title AND p.artist = m.name AND p.length = m.duration
) WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
