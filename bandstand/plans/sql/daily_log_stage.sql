-- Log records of the files of 2026-03-15, typed as the staging table.
SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName, length, level,
       location, method, page, registration, sessionId, song, CAST(status AS INTEGER) AS status, ts, userAgent,
       CASE WHEN userId = '' THEN NULL ELSE CAST(userId AS INTEGER) END AS userId
FROM listen_events
WHERE contains(file_name, '2026-03-15')
  AND (userId = '' OR (regexp_full_match(userId, '[+-]?[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL))
