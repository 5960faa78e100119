-- Rows and columns of each raw table.
SELECT 'activity_log' AS table_name, count(*) AS rows, 19 AS columns FROM activity_log
UNION ALL SELECT 'event_csv', count(*), 18 FROM event_csv
UNION ALL SELECT 'song_files', count(*), 11 FROM song_files
UNION ALL SELECT 'immigration_records', count(*), 29 FROM immigration_records
UNION ALL SELECT 'airport_codes', count(*), 12 FROM airport_codes
UNION ALL SELECT 'us_city_demographics', count(*), 12 FROM us_city_demographics
UNION ALL SELECT 'city_temperatures', count(*), 7 FROM city_temperatures
