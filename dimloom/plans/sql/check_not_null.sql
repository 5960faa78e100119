-- NULLs in the required columns of the staged star tables.
WITH ev AS (
SELECT CASE WHEN regexp_full_match(artist, '\s*') THEN NULL ELSE left(artist, list_max(list_filter(range(0, length(artist) + 1), lambda k: strlen(left(artist, k::INTEGER)) <= 25))::INTEGER) END AS artist,
       CASE WHEN regexp_full_match(auth, '\s*') THEN NULL ELSE left(auth, list_max(list_filter(range(0, length(auth) + 1), lambda k: strlen(left(auth, k::INTEGER)) <= 25))::INTEGER) END AS auth,
       CASE WHEN regexp_full_match(firstName, '\s*') THEN NULL ELSE left(firstName, list_max(list_filter(range(0, length(firstName) + 1), lambda k: strlen(left(firstName, k::INTEGER)) <= 10))::INTEGER) END AS firstName,
       CASE WHEN regexp_full_match(gender, '\s*') THEN NULL ELSE left(gender, list_max(list_filter(range(0, length(gender) + 1), lambda k: strlen(left(gender, k::INTEGER)) <= 1))::INTEGER) END AS gender,
       itemInSession,
       CASE WHEN regexp_full_match(lastName, '\s*') THEN NULL ELSE left(lastName, list_max(list_filter(range(0, length(lastName) + 1), lambda k: strlen(left(lastName, k::INTEGER)) <= 10))::INTEGER) END AS lastName,
       length,
       CASE WHEN regexp_full_match(level, '\s*') THEN NULL ELSE left(level, list_max(list_filter(range(0, length(level) + 1), lambda k: strlen(left(level, k::INTEGER)) <= 6))::INTEGER) END AS level,
       CASE WHEN regexp_full_match(location, '\s*') THEN NULL ELSE left(location, list_max(list_filter(range(0, length(location) + 1), lambda k: strlen(left(location, k::INTEGER)) <= 25))::INTEGER) END AS location,
       CASE WHEN regexp_full_match(method, '\s*') THEN NULL ELSE left(method, list_max(list_filter(range(0, length(method) + 1), lambda k: strlen(left(method, k::INTEGER)) <= 6))::INTEGER) END AS method,
       CASE WHEN regexp_full_match(page, '\s*') THEN NULL ELSE left(page, list_max(list_filter(range(0, length(page) + 1), lambda k: strlen(left(page, k::INTEGER)) <= 10))::INTEGER) END AS page,
       registration,
       sessionId,
       CASE WHEN regexp_full_match(song, '\s*') THEN NULL ELSE left(song, list_max(list_filter(range(0, length(song) + 1), lambda k: strlen(left(song, k::INTEGER)) <= 25))::INTEGER) END AS song,
       status,
       ts,
       CASE WHEN regexp_full_match(userAgent, '\s*') THEN NULL ELSE left(userAgent, list_max(list_filter(range(0, length(userAgent) + 1), lambda k: strlen(left(userAgent, k::INTEGER)) <= 25))::INTEGER) END AS userAgent,
       CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS userId
FROM activity_log
),
sc AS (
SELECT CASE WHEN regexp_full_match(song_id, '\s*') THEN NULL ELSE left(song_id, list_max(list_filter(range(0, length(song_id) + 1), lambda k: strlen(left(song_id, k::INTEGER)) <= 256))::INTEGER) END AS song_id,
       num_songs,
       CASE WHEN regexp_full_match(artist_id, '\s*') THEN NULL ELSE left(artist_id, list_max(list_filter(range(0, length(artist_id) + 1), lambda k: strlen(left(artist_id, k::INTEGER)) <= 256))::INTEGER) END AS artist_id,
       artist_latitude,
       artist_longitude,
       CASE WHEN regexp_full_match(artist_location, '\s*') THEN NULL ELSE left(artist_location, list_max(list_filter(range(0, length(artist_location) + 1), lambda k: strlen(left(artist_location, k::INTEGER)) <= 256))::INTEGER) END AS artist_location,
       CASE WHEN regexp_full_match(artist_name, '\s*') THEN NULL ELSE left(artist_name, list_max(list_filter(range(0, length(artist_name) + 1), lambda k: strlen(left(artist_name, k::INTEGER)) <= 256))::INTEGER) END AS artist_name,
       CASE WHEN regexp_full_match(title, '\s*') THEN NULL ELSE left(title, list_max(list_filter(range(0, length(title) + 1), lambda k: strlen(left(title, k::INTEGER)) <= 256))::INTEGER) END AS title,
       duration,
       year
FROM song_files
),
songplays AS (
  SELECT e.ts, e.userId AS user_id FROM ev e JOIN sc s ON e.song = s.title AND e.artist = s.artist_name
)
SELECT table_name, column_name, null_count, null_count = 0 AS passed FROM (
SELECT 'songplays' AS table_name, 'start_time' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS null_count FROM songplays
UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM songplays
UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE userId IS NULL) FROM ev
UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM sc
UNION ALL SELECT 'songs', 'title', count(*) FILTER (WHERE title IS NULL) FROM sc
UNION ALL SELECT 'songs', 'duration', count(*) FILTER (WHERE duration IS NULL) FROM sc
UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM sc
UNION ALL SELECT 'artists', 'artist_name', count(*) FILTER (WHERE artist_name IS NULL) FROM sc
UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE ts IS NULL) FROM ev
)
