-- Fields of delimited event records that fail typing.
WITH f AS (
  SELECT file_name, line_no, 'itemInSession' AS field, itemInSession AS value FROM event_rows
  UNION ALL SELECT file_name, line_no, 'sessionId', sessionId FROM event_rows
  UNION ALL SELECT file_name, line_no, 'status', status FROM event_rows
  UNION ALL SELECT file_name, line_no, 'ts', ts FROM event_rows
  UNION ALL SELECT file_name, line_no, 'userId', userId FROM event_rows
  UNION ALL SELECT file_name, line_no, 'length', length FROM event_rows
  UNION ALL SELECT file_name, line_no, 'registration', registration FROM event_rows
)
SELECT file_name, line_no, field, value FROM f
WHERE value <> '' AND NOT (
  CASE WHEN field IN ('length', 'registration')
       THEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       WHEN field = 'userId' THEN regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
       ELSE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL END)
