-- Last-written extract row per (user, session, item).
SELECT TRY_CAST(userId AS INTEGER) AS user_id, TRY_CAST(sessionId AS BIGINT) AS session_id,
       TRY_CAST(itemInSession AS INTEGER) AS item_in_session,
       artist AS artist_name, song AS song_title, firstName AS first_name, lastName AS last_name
FROM event_rows
WHERE artist <> ''
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER), TRY_CAST(sessionId AS BIGINT),
                           TRY_CAST(itemInSession AS INTEGER) ORDER BY file_name DESC, line_no DESC) = 1
