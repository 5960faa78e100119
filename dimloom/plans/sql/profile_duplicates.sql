-- Repeated whole rows of each raw table (the saved row index ignored).
WITH c AS (
  SELECT 'activity_log' AS table_name, (SELECT count(*) FROM activity_log) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_log)) AS distinct_rows
  UNION ALL SELECT 'event_csv', (SELECT count(*) FROM event_csv), (SELECT count(*) FROM (SELECT DISTINCT * FROM event_csv))
  UNION ALL SELECT 'song_files', (SELECT count(*) FROM song_files), (SELECT count(*) FROM (SELECT DISTINCT * FROM song_files))
  UNION ALL SELECT 'immigration_records', (SELECT count(*) FROM immigration_records), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_c0) FROM immigration_records))
  UNION ALL SELECT 'airport_codes', (SELECT count(*) FROM airport_codes), (SELECT count(*) FROM (SELECT DISTINCT * FROM airport_codes))
  UNION ALL SELECT 'us_city_demographics', (SELECT count(*) FROM us_city_demographics), (SELECT count(*) FROM (SELECT DISTINCT * FROM us_city_demographics))
  UNION ALL SELECT 'city_temperatures', (SELECT count(*) FROM city_temperatures), (SELECT count(*) FROM (SELECT DISTINCT * FROM city_temperatures))
)
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeats, rows > distinct_rows AS has_repeats FROM c
