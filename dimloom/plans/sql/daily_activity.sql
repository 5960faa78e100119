-- Plays, listeners and paid plays per UTC day.
WITH p AS (SELECT CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id, level, make_timestamp((ts - (ts % 1000)) * 1000) AS start_time FROM activity_log WHERE page = 'NextSong')
SELECT CAST(start_time AS DATE) AS day, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM p WHERE user_id IS NOT NULL GROUP BY 1
