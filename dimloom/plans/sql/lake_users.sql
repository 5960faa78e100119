-- User columns of each distinct play.
SELECT CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM (SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId FROM activity_log WHERE page = 'NextSong')
