-- Artist dimension: first record per artist id among line 1 of each song file.
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_files
WHERE line_no = 1
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_name, line_no) = 1
