-- Every song record, typed as the staging table.
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
       artist_name, song_id, title, duration, CAST(year AS INTEGER) AS year
FROM song_files
