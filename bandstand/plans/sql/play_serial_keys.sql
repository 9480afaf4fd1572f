-- Dense play numbers over (load date, arrival order); the load is the date in the file name.
SELECT file_name, line_no,
       row_number() OVER (ORDER BY regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1),
                          ts, sessionId, itemInSession, file_name, line_no) AS songplay_id
FROM listen_events
WHERE page = 'NextSong'
