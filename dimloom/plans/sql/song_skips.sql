-- Plays, skips and seconds heard of every song, with the next later play of the session as its end.
WITH songs AS (SELECT song_id, title, artist_id, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn
  FROM song_files WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
) WHERE rn = 1),
artists AS (SELECT artist_id, artist_name FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn
  FROM song_files WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
) WHERE rn = 1),
m AS (SELECT title, artist_name, duration, min(song_id) AS song_id FROM songs JOIN artists USING (artist_id) GROUP BY ALL),
lines AS (SELECT DISTINCT * EXCLUDE (log_file) FROM activity_log WHERE page = 'NextSong'),
p AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id FROM lines),
e AS (
  SELECT p.*, min(ts) OVER (PARTITION BY user_id, sessionId ORDER BY ts RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ts
  FROM p WHERE user_id IS NOT NULL
)
SELECT m.song_id, count(*) AS plays, count(*) FILTER (WHERE next_ts - ts < 1000 * e.length) AS skips,
       sum(CASE WHEN next_ts - ts < 1000 * e.length THEN (next_ts - ts) / 1000 ELSE e.length END) AS seconds_heard
FROM e JOIN m ON e.song = m.title AND e.artist = m.artist_name AND e.length = m.duration
GROUP BY m.song_id
