-- Distinct plays paired with catalog records of the same title and artist name.
WITH p AS (SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId FROM activity_log WHERE page = 'NextSong')
SELECT make_timestamp((ts - (ts % 1000)) * 1000) AS start_time, CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id, p.level, s.song_id, s.artist_id,
       p.sessionId AS session_id, s.artist_location AS location, p.userAgent AS user_agent,
       CAST(year(make_timestamp((ts - (ts % 1000)) * 1000)) AS INTEGER) AS year, CAST(month(make_timestamp((ts - (ts % 1000)) * 1000)) AS INTEGER) AS month
FROM p JOIN song_files s ON p.song = s.title AND p.artist = s.artist_name
