-- Songs of unmatched plays, compared without case, outer white space and exact length.
WITH f AS (WITH songs AS (SELECT song_id, title, artist_id, year, duration FROM (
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
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent, p.song, p.artist, p.length
FROM p LEFT JOIN m ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration
WHERE p.user_id IS NOT NULL),
k AS (
  SELECT song_id, artist_id FROM song_files WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path) = 1
),
m AS (
  SELECT f.songplay_id, min(r.song_id) AS song_id
  FROM f JOIN song_files r ON trim(regexp_replace(lower(f.song), '\s+', ' ', 'g')) = trim(regexp_replace(lower(r.title), '\s+', ' ', 'g')) AND trim(regexp_replace(lower(f.artist), '\s+', ' ', 'g')) = trim(regexp_replace(lower(r.artist_name), '\s+', ' ', 'g')) AND abs(r.duration - f.length) <= 0.5
  WHERE f.song_id IS NULL AND r.song_id IN (SELECT song_id FROM k) GROUP BY 1
)
SELECT songplay_id, m.song_id, k.artist_id FROM m JOIN k USING (song_id)
