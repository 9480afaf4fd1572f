-- Distinct catalog song rows with duration rounded half away from zero to decimal(18,0).
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
       CAST(round(duration) AS DECIMAL(18,0)) AS duration
FROM song_files
