-- Listeners whose level changes between consecutive plays.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id FROM activity_log WHERE page = 'NextSong'
),
o AS (
  SELECT user_id, level,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, log_file, artist NULLS FIRST, auth NULLS FIRST, firstName NULLS FIRST, gender NULLS FIRST, lastName NULLS FIRST, length NULLS FIRST, level NULLS FIRST, location NULLS FIRST, method NULLS FIRST, page NULLS FIRST, registration NULLS FIRST, song NULLS FIRST, status NULLS FIRST, userAgent NULLS FIRST, userId NULLS FIRST) AS rn,
         lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, log_file, artist NULLS FIRST, auth NULLS FIRST, firstName NULLS FIRST, gender NULLS FIRST, lastName NULLS FIRST, length NULLS FIRST, level NULLS FIRST, location NULLS FIRST, method NULLS FIRST, page NULLS FIRST, registration NULLS FIRST, song NULLS FIRST, status NULLS FIRST, userAgent NULLS FIRST, userId NULLS FIRST) AS prev
  FROM p WHERE user_id IS NOT NULL
)
SELECT user_id, (list(level ORDER BY rn))[1] AS first_level, (list(level ORDER BY rn DESC))[1] AS last_level,
       CAST(sum(CASE WHEN prev IS NOT NULL AND prev <> level THEN 1 ELSE 0 END) AS BIGINT) AS changes,
       count(*) AS plays
FROM o GROUP BY user_id
HAVING sum(CASE WHEN prev IS NOT NULL AND prev <> level THEN 1 ELSE 0 END) > 0
