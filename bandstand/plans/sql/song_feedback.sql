-- Thumbs and playlist additions credited to the last play before them in their session.
WITH once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
      method, page, registration, sessionId, song, status, ts, userAgent, userId ORDER BY file_name, line_no) AS n
    FROM listen_events) WHERE n = 1
),
credited AS (
  SELECT page, last_value(CASE WHEN page = 'NextSong' THEN {'artist': artist, 'song': song} END IGNORE NULLS)
    OVER (PARTITION BY sessionId ORDER BY itemInSession, ts, file_name, line_no) AS play
  FROM once
)
SELECT play.artist AS artist_name, play.song AS song_title, count(*) FILTER (page = 'NextSong') AS plays,
  count(*) FILTER (page = 'Thumbs Up') AS thumbs_up, count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
  count(*) FILTER (page = 'Add to Playlist') AS playlist_adds
FROM credited WHERE play IS NOT NULL GROUP BY ALL
