-- Last-written extract row per (session, item).
SELECT TRY_CAST(sessionId AS BIGINT) AS session_id, TRY_CAST(itemInSession AS INTEGER) AS item_in_session,
       artist AS artist_name, song AS song_title, TRY_CAST(length AS FLOAT) AS song_length
FROM event_rows
WHERE artist <> ''
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(sessionId AS BIGINT), TRY_CAST(itemInSession AS INTEGER)
                           ORDER BY file_name DESC, line_no DESC) = 1
