-- Files and records per raw dataset.
SELECT 'song_data' AS dataset, count(DISTINCT file_path) AS files, count(*) AS records FROM song_files
UNION ALL SELECT 'log_data', count(DISTINCT log_file), count(*) FROM activity_log
UNION ALL SELECT 'event_data', count(DISTINCT csv_file), count(*) FROM event_csv
