-- The event extract: rows naming an artist, eleven fields as text.
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM event_rows
WHERE artist <> ''
