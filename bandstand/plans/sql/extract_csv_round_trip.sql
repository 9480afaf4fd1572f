-- The extract read back from quoted CSV equals the extract.
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM event_rows
WHERE artist <> ''
