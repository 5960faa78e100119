-- User columns of every staged log line.
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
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
)
