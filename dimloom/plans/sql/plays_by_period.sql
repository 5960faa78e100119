-- Plays, listeners and active days on weekends and weekdays (no holidays given).
WITH p AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id, CAST(make_timestamp((ts - (ts % 1000)) * 1000) AS DATE) AS d FROM activity_log WHERE page = 'NextSong'
)
SELECT CASE WHEN dayofweek(d) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS period,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT d) AS days
FROM p WHERE user_id IS NOT NULL GROUP BY 1
