-- Song dimension: first record per song id among line 1 of each song file.
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_files
WHERE line_no = 1
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_name, line_no) = 1
