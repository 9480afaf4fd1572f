-- Plays and distinct non-empty listeners per UTC hour of event time.
SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM listen_events
WHERE page = 'NextSong'
GROUP BY 1
