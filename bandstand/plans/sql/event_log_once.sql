-- Each event once, with its first delivery, the number of deliveries and its lateness.
WITH o AS (
  SELECT *, row_number() OVER (w ORDER BY file_name, line_no) AS n, count(*) OVER w AS deliveries
  FROM listen_events
  WINDOW w AS (PARTITION BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
               page, registration, sessionId, song, status, ts, userAgent, userId)
)
SELECT file_name, line_no, artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
       registration, sessionId, song, status, ts, userAgent, userId, deliveries,
       date_diff('day', CAST(epoch_ms(ts) AS DATE), TRY_CAST(regexp_extract(file_name, '\d{4}-\d{2}-\d{2}') AS DATE)) AS days_late
FROM o WHERE n = 1
