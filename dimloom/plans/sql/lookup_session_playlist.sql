-- Songs of the user session with the most items (ties by smallest user, then session), in item order.
WITH t AS (SELECT CAST(userId AS INTEGER) AS userId, CAST(sessionId AS INTEGER) AS sessionId, CAST(itemInSession AS INTEGER) AS itemInSession,
       artist, song, firstName, lastName FROM (
  SELECT *, row_number() OVER (PARTITION BY CAST(userId AS INTEGER), CAST(sessionId AS INTEGER), CAST(itemInSession AS INTEGER) ORDER BY csv_file DESC, CAST(ts AS DOUBLE) DESC, CAST(sessionId AS DOUBLE) DESC, CAST(itemInSession AS DOUBLE) DESC, artist DESC, auth DESC, firstName DESC, gender DESC, lastName DESC, length DESC, level DESC, location DESC, method DESC, page DESC, registration DESC, song DESC, status DESC, userId DESC) AS rn
  FROM event_csv WHERE artist <> ''
) WHERE rn = 1),
pick AS (SELECT userId AS u, sessionId AS s FROM t GROUP BY 1, 2 ORDER BY count(*) DESC, u, s LIMIT 1)
SELECT itemInSession, artist, song, firstName, lastName FROM t, pick
WHERE t.userId = pick.u AND t.sessionId = pick.s ORDER BY itemInSession
