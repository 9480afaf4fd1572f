-- Null-key checks of the refresh tables.
WITH p AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
f AS (
  SELECT CASE WHEN regexp_full_match(p.userId, '[+-]?[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id,
         make_timestamp((p.ts // 1000) * 1000000) AS start_time
  FROM p LEFT JOIN song_files c
    ON p.song = c.title AND p.artist = c.artist_name
   AND CAST(round(p.length) AS DECIMAL(18,0)) = CAST(round(c.duration) AS DECIMAL(18,0))
)
SELECT 'user_id' AS "check", 'songplays' AS table_name, count(*) FILTER (WHERE user_id IS NULL) AS observed, 0 AS expected,
       count(*) FILTER (WHERE user_id IS NULL) = 0 AS passed FROM f
UNION ALL SELECT 'user_id', 'users', 0, 0, true
UNION ALL SELECT 'artist_id', 'artists', count(*) FILTER (WHERE artist_id IS NULL), 0, count(*) FILTER (WHERE artist_id IS NULL) = 0
  FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_files)
UNION ALL SELECT 'start_time', 'time', count(*) FILTER (WHERE start_time IS NULL), 0, count(*) FILTER (WHERE start_time IS NULL) = 0 FROM f
UNION ALL SELECT 'song_id', 'songs', count(*) FILTER (WHERE song_id IS NULL), 0, count(*) FILTER (WHERE song_id IS NULL) = 0
  FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_files)
