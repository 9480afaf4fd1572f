-- Per listening session: user of the first play, plays, first and last play, seconds listened.
SELECT sessionId AS session_id,
       arg_min(CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END,
               (ts, sessionId, itemInSession, file_name, line_no)) AS user_id,
       count(*) AS plays, min(make_timestamp(ts * 1000)) AS first_play, max(make_timestamp(ts * 1000)) AS last_play,
       sum(length) AS listened_seconds
FROM listen_events
WHERE page = 'NextSong'
GROUP BY 1
