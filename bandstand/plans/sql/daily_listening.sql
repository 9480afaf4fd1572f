-- Plays, distinct non-empty listeners and paid share per UTC day.
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM listen_events
WHERE page = 'NextSong'
GROUP BY 1
