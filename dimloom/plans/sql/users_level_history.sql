-- Runs of consecutive plays with one level, per listener.
WITH o AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS uid_, level, ts, row_number() OVER w AS rn, lag(level) OVER w AS prev
  FROM activity_log WHERE page = 'NextSong'
  WINDOW w AS (PARTITION BY CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END ORDER BY ts, sessionId, itemInSession, log_file, artist NULLS FIRST, auth NULLS FIRST, firstName NULLS FIRST, gender NULLS FIRST, lastName NULLS FIRST, length NULLS FIRST, level NULLS FIRST, location NULLS FIRST, method NULLS FIRST, page NULLS FIRST, registration NULLS FIRST, song NULLS FIRST, status NULLS FIRST, userAgent NULLS FIRST, userId NULLS FIRST)
),
v AS (SELECT uid_, level, rn, make_timestamp((ts - (ts % 1000)) * 1000) AS t FROM o WHERE uid_ IS NOT NULL AND (rn = 1 OR prev IS DISTINCT FROM level))
SELECT uid_ AS user_id, CAST(row_number() OVER w AS INTEGER) AS version, level, t AS valid_from, lead(t) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY uid_ ORDER BY rn)
