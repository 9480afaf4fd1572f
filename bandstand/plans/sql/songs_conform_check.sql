-- Refresh song rows a typed table accepts: non-NULL id, text of at most 256 characters.
SELECT * FROM (
  SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
         CAST(round(duration) AS DECIMAL(18,0)) AS duration
  FROM song_files
) WHERE song_id IS NOT NULL AND length(song_id) <= 256
    AND (title IS NULL OR length(title) <= 256) AND (artist_id IS NULL OR length(artist_id) <= 256)
