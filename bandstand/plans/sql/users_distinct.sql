-- Distinct user attributes of plays.
SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events
WHERE page = 'NextSong' AND regexp_full_match(userId, '[+-]?[0-9]+')
