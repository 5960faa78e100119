-- Row counts of the five keyed star tables.
SELECT 'songs' AS table_name, (SELECT count(*) FROM (SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn
  FROM song_files
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
) WHERE rn = 1)) AS row_count
UNION ALL
SELECT 'artists' AS table_name, (SELECT count(*) FROM (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn
  FROM song_files
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
) WHERE rn = 1)) AS row_count
UNION ALL
SELECT 'users' AS table_name, (SELECT count(*) FROM (WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id FROM activity_log WHERE page = 'NextSong'
)
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, log_file, artist NULLS FIRST, auth NULLS FIRST, firstName NULLS FIRST, gender NULLS FIRST, lastName NULLS FIRST, length NULLS FIRST, level NULLS FIRST, location NULLS FIRST, method NULLS FIRST, page NULLS FIRST, registration NULLS FIRST, song NULLS FIRST, status NULLS FIRST, userAgent NULLS FIRST, userId NULLS FIRST) AS rn
  FROM p WHERE user_id IS NOT NULL
) WHERE rn = 1)) AS row_count
UNION ALL
SELECT 'time' AS table_name, (SELECT count(*) FROM (WITH t AS (SELECT DISTINCT make_timestamp((ts - (ts % 1000)) * 1000) AS start_time FROM activity_log WHERE page = 'NextSong')
SELECT start_time::TIMESTAMP AS start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM t)) AS row_count
UNION ALL
SELECT 'songplays' AS table_name, (SELECT count(*) FROM (-- title, artist name and exact duration (lowest song id wins).
WITH songs AS (SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn
  FROM song_files
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
) WHERE rn = 1),
artists AS (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn
  FROM song_files
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
) WHERE rn = 1),
m AS (
  SELECT s.title, a.artist_name, s.duration, min(s.song_id) AS song_id, arg_min(s.artist_id, s.song_id) AS artist_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id
  GROUP BY s.title, a.artist_name, s.duration
),
p AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id FROM activity_log WHERE page = 'NextSong'
)
SELECT CAST(row_number() OVER (ORDER BY ts, sessionId, itemInSession, log_file, artist NULLS FIRST, auth NULLS FIRST, firstName NULLS FIRST, gender NULLS FIRST, lastName NULLS FIRST, length NULLS FIRST, level NULLS FIRST, location NULLS FIRST, method NULLS FIRST, page NULLS FIRST, registration NULLS FIRST, song NULLS FIRST, status NULLS FIRST, userAgent NULLS FIRST, userId NULLS FIRST) AS BIGINT) AS songplay_id,
       make_timestamp((ts - (ts % 1000)) * 1000) AS start_time, p.user_id, p.level, m.song_id, m.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN m ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration
WHERE p.user_id IS NOT NULL)) AS row_count
