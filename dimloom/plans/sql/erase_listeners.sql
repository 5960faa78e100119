-- How many rows of the raw events and of two lake tables belong to listeners who cancelled.
WITH log AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS id FROM activity_log),
gone AS (SELECT DISTINCT id FROM log WHERE page = 'Cancellation Confirmation' AND id IS NOT NULL),
plays AS (SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId, id FROM log WHERE page = 'NextSong'),
ids AS (
  SELECT 'log_data' AS dataset, id FROM log
  UNION ALL SELECT 'event_data', CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END FROM event_csv
  UNION ALL SELECT 'users', id FROM plays
  UNION ALL SELECT 'songplays', id FROM plays JOIN song_files ON song = title AND artist = artist_name
),
sets AS (SELECT unnest(['log_data', 'event_data', 'users', 'songplays']) AS dataset),
marked AS (SELECT dataset, gone.id IS NOT NULL AS erased FROM ids LEFT JOIN gone USING (id))
SELECT dataset, count(erased) AS rows_before, count(*) FILTER (WHERE erased) AS removed, count(*) FILTER (WHERE NOT erased) AS rows_left
FROM sets LEFT JOIN marked USING (dataset) GROUP BY dataset
