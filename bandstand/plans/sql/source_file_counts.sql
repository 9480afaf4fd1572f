-- Files and records of each raw file tree.
SELECT 'song_files' AS table_name, count(DISTINCT file_name) AS files, count(*) AS records FROM song_files
UNION ALL SELECT 'listen_events', count(DISTINCT file_name), count(*) FROM listen_events
UNION ALL SELECT 'event_rows', count(DISTINCT file_name), count(*) FROM event_rows
