-- Row counts of the five hourly tables after a run and a rerun, all non-empty.
SELECT table_name, row_count, row_count > 0 AS passed FROM (
SELECT 'songplays' AS table_name, (SELECT count(*) FROM (WITH c AS (
  SELECT md5(concat_ws('|', CAST(p.sessionId AS VARCHAR), CAST(p.itemInSession AS VARCHAR), CAST(p.ts AS VARCHAR), s.song_id)) AS playid,
         make_timestamp((ts - (ts % 1000)) * 1000) AS start_time, CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS userid, p.level, s.song_id AS songid, s.artist_id AS artistid,
         p.sessionId AS sessionid, p.location, p.userAgent AS user_agent, p.ts, p.log_file
  FROM activity_log p JOIN song_files s ON p.song = s.title AND p.artist = s.artist_name
  WHERE p.page = 'NextSong'
)
SELECT playid, start_time, userid, level, songid, artistid, sessionid, location, user_agent FROM (
  SELECT *, row_number() OVER (PARTITION BY playid ORDER BY ts, log_file, songid, start_time, userid NULLS FIRST, level NULLS FIRST,
                                  artistid NULLS FIRST, sessionid, location NULLS FIRST, user_agent NULLS FIRST) AS rn
  FROM c
) WHERE rn = 1)) AS row_count
UNION ALL
SELECT 'users' AS table_name, (SELECT count(*) FROM (WITH p AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS uid_ FROM activity_log WHERE page = 'NextSong')
SELECT uid_ AS userid, firstName AS first_name, lastName AS last_name, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY uid_ ORDER BY ts DESC, sessionId DESC, itemInSession DESC, log_file DESC,
         firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
  FROM p WHERE uid_ IS NOT NULL
) WHERE rn = 1)) AS row_count
UNION ALL
SELECT 'songs' AS table_name, (SELECT count(*) FROM (SELECT song_id AS songid, title, artist_id AS artistid, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn FROM song_files WHERE song_id IS NOT NULL
) WHERE rn = 1)) AS row_count
UNION ALL
SELECT 'artists' AS table_name, (SELECT count(*) FROM (SELECT artist_id AS artistid, artist_name AS name, artist_location AS location,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS lattitude, CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn FROM song_files WHERE artist_id IS NOT NULL
) WHERE rn = 1)) AS row_count
UNION ALL
SELECT 'time' AS table_name, (SELECT count(*) FROM (WITH f AS (WITH c AS (
  SELECT md5(concat_ws('|', CAST(p.sessionId AS VARCHAR), CAST(p.itemInSession AS VARCHAR), CAST(p.ts AS VARCHAR), s.song_id)) AS playid,
         make_timestamp((ts - (ts % 1000)) * 1000) AS start_time, CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS userid, p.level, s.song_id AS songid, s.artist_id AS artistid,
         p.sessionId AS sessionid, p.location, p.userAgent AS user_agent, p.ts, p.log_file
  FROM activity_log p JOIN song_files s ON p.song = s.title AND p.artist = s.artist_name
  WHERE p.page = 'NextSong'
)
SELECT playid, start_time, userid, level, songid, artistid, sessionid, location, user_agent FROM (
  SELECT *, row_number() OVER (PARTITION BY playid ORDER BY ts, log_file, songid, start_time, userid NULLS FIRST, level NULLS FIRST,
                                  artistid NULLS FIRST, sessionid, location NULLS FIRST, user_agent NULLS FIRST) AS rn
  FROM c
) WHERE rn = 1), t AS (SELECT DISTINCT start_time FROM f)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, strftime(start_time, '%b') AS month,
       CAST(year(start_time) AS INTEGER) AS year, strftime(start_time, '%a') AS weekday
FROM t)) AS row_count
)
