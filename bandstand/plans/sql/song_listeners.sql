-- Listeners of the title with the most listeners (smallest title on ties), by user id.
WITH t AS (
  SELECT song AS song_title, TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name
  FROM event_rows WHERE artist <> ''
  QUALIFY row_number() OVER (PARTITION BY song, TRY_CAST(userId AS INTEGER) ORDER BY file_name DESC, line_no DESC) = 1
), pick AS (
  SELECT song_title FROM t GROUP BY song_title ORDER BY count(*) DESC, song_title ASC LIMIT 1
)
SELECT user_id, first_name, last_name FROM t WHERE song_title = (SELECT song_title FROM pick)
ORDER BY user_id
