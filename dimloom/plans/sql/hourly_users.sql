-- Each listener's attributes from the last play by ts, session, item, file.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN try_cast(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS uid_ FROM activity_log WHERE page = 'NextSong')
SELECT uid_ AS userid, firstName AS first_name, lastName AS last_name, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY uid_ ORDER BY ts DESC, sessionId DESC, itemInSession DESC, log_file DESC,
         firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
  FROM p WHERE uid_ IS NOT NULL
) WHERE rn = 1
