WITH typed AS (
  SELECT CAST(sessionId AS BIGINT) AS session_id, CAST(itemInSession AS INT) AS item_in_session, CAST(userId AS INT) AS user_id,
         artist AS artist_name, song AS song_title, CAST(length AS FLOAT) AS song_length, firstName AS first_name,
         lastName AS last_name, (file_name, line_no) AS written
  FROM event_rows WHERE artist <> ''
),
items AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY written DESC) = 1),
users AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY user_id, session_id, item_in_session ORDER BY written DESC) = 1),
songs AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY song_title, user_id ORDER BY written DESC) = 1),
title AS (SELECT song_title FROM songs GROUP BY song_title ORDER BY count(*) DESC, song_title LIMIT 1)
SELECT 'session_item_lookup' AS lookup, CAST(NULL AS INT) AS item_in_session, artist_name, song_title, song_length,
       CAST(NULL AS INT) AS user_id, CAST(NULL AS VARCHAR) AS first_name, CAST(NULL AS VARCHAR) AS last_name
FROM items WHERE item_in_session = 4 AND session_id = (SELECT min(session_id) FROM items WHERE item_in_session = 4)
UNION ALL
SELECT 'session_playlist', item_in_session, artist_name, song_title, NULL, NULL, first_name, last_name
FROM users WHERE user_id = 5 AND session_id = (SELECT min(session_id) FROM users WHERE user_id = 5)
UNION ALL
SELECT 'song_listeners', NULL, NULL, NULL, NULL, user_id, first_name, last_name
FROM songs WHERE song_title = (SELECT song_title FROM title)
