-- Row counts of the five tables of the merging star load.
WITH p AS (SELECT * FROM listen_events WHERE page = 'NextSong')
SELECT 'songplays' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM p
UNION ALL
SELECT 'users', count(DISTINCT CAST(userId AS INTEGER)), count(DISTINCT CAST(userId AS INTEGER)) > 0 FROM p WHERE regexp_full_match(userId, '[+-]?[0-9]+')
UNION ALL
SELECT 'songs', count(DISTINCT song_id), count(DISTINCT song_id) > 0 FROM song_files WHERE line_no = 1
UNION ALL
SELECT 'artists', count(DISTINCT artist_id), count(DISTINCT artist_id) > 0 FROM song_files WHERE line_no = 1
UNION ALL
SELECT 'time', count(DISTINCT ts), count(DISTINCT ts) > 0 FROM p
