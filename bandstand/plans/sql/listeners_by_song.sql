-- Last-written extract row per (title, user).
SELECT song AS song_title, TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name
FROM event_rows
WHERE artist <> ''
QUALIFY row_number() OVER (PARTITION BY song, TRY_CAST(userId AS INTEGER) ORDER BY file_name DESC, line_no DESC) = 1
