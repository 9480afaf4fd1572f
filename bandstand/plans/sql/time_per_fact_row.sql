-- One calendar row per refresh fact row; month and weekday (Sunday = 0) as text.
WITH p AS (
  SELECT make_timestamp((ts // 1000) * 1000000) AS st, song, artist, length FROM listen_events WHERE page = 'NextSong'
), f AS (
  SELECT p.st FROM p LEFT JOIN song_files c
    ON p.song = c.title AND p.artist = c.artist_name
   AND CAST(round(p.length) AS DECIMAL(18,0)) = CAST(round(c.duration) AS DECIMAL(18,0))
)
SELECT st AS start_time, CAST(hour(st) AS INTEGER) AS hour, CAST(day(st) AS INTEGER) AS day,
       CAST(weekofyear(st) AS INTEGER) AS week, CAST(month(st) AS VARCHAR) AS month,
       CAST(year(st) AS INTEGER) AS year, CAST(dayofweek(st) AS VARCHAR) AS weekday
FROM f
