-- Stored plays per hour after backfilling every hour.
WITH f AS (WITH c AS (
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
) WHERE rn = 1)
SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS plays FROM f GROUP BY 1
