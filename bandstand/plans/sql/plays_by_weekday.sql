-- Plays of users with id below 20 per weekday (Monday = 0), in weekday order.
SELECT CAST(isodow(make_timestamp(ts * 1000)) - 1 AS INTEGER) AS weekday, count(*) AS plays
FROM listen_events
WHERE page = 'NextSong' AND regexp_full_match(userId, '[+-]?[0-9]+') AND CAST(userId AS INTEGER) < 20
GROUP BY 1
ORDER BY 1
