-- Row and column counts of the raw tables.
SELECT 'song_files' AS table_name, count(*) AS row_count, 12 AS column_count FROM song_files
UNION ALL SELECT 'listen_events', count(*), 20 FROM listen_events
UNION ALL SELECT 'event_rows', count(*), 19 FROM event_rows
UNION ALL SELECT 'arrivals', count(*), 28 FROM arrivals
UNION ALL SELECT 'city_demographics', count(*), 12 FROM city_demographics
UNION ALL SELECT 'airport_codes', count(*), 12 FROM airport_codes
UNION ALL SELECT 'code_lines', count(*), 2 FROM code_lines
