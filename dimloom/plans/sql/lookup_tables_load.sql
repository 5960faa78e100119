-- Row counts of the consolidated events and the three lookup tables.
SELECT 'consolidated_events' AS table_name, (SELECT count(*) FROM (SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM event_csv WHERE artist <> '')) AS row_count
UNION ALL
SELECT 'plays_by_session' AS table_name, (SELECT count(*) FROM (SELECT CAST(sessionId AS INTEGER) AS sessionId, CAST(itemInSession AS INTEGER) AS itemInSession, artist, song, CAST(length AS FLOAT) AS length FROM (
  SELECT *, row_number() OVER (PARTITION BY CAST(sessionId AS INTEGER), CAST(itemInSession AS INTEGER) ORDER BY csv_file DESC, CAST(ts AS DOUBLE) DESC, CAST(sessionId AS DOUBLE) DESC, CAST(itemInSession AS DOUBLE) DESC, artist DESC, auth DESC, firstName DESC, gender DESC, lastName DESC, length DESC, level DESC, location DESC, method DESC, page DESC, registration DESC, song DESC, status DESC, userId DESC) AS rn
  FROM event_csv WHERE artist <> ''
) WHERE rn = 1)) AS row_count
UNION ALL
SELECT 'plays_by_user_session' AS table_name, (SELECT count(*) FROM (SELECT CAST(userId AS INTEGER) AS userId, CAST(sessionId AS INTEGER) AS sessionId, CAST(itemInSession AS INTEGER) AS itemInSession,
       artist, song, firstName, lastName FROM (
  SELECT *, row_number() OVER (PARTITION BY CAST(userId AS INTEGER), CAST(sessionId AS INTEGER), CAST(itemInSession AS INTEGER) ORDER BY csv_file DESC, CAST(ts AS DOUBLE) DESC, CAST(sessionId AS DOUBLE) DESC, CAST(itemInSession AS DOUBLE) DESC, artist DESC, auth DESC, firstName DESC, gender DESC, lastName DESC, length DESC, level DESC, location DESC, method DESC, page DESC, registration DESC, song DESC, status DESC, userId DESC) AS rn
  FROM event_csv WHERE artist <> ''
) WHERE rn = 1)) AS row_count
UNION ALL
SELECT 'listeners_by_song' AS table_name, (SELECT count(*) FROM (SELECT song, CAST(userId AS INTEGER) AS userId, firstName, lastName FROM (
  SELECT *, row_number() OVER (PARTITION BY song, CAST(userId AS INTEGER) ORDER BY csv_file DESC, CAST(ts AS DOUBLE) DESC, CAST(sessionId AS DOUBLE) DESC, CAST(itemInSession AS DOUBLE) DESC, artist DESC, auth DESC, firstName DESC, gender DESC, lastName DESC, length DESC, level DESC, location DESC, method DESC, page DESC, registration DESC, song DESC, status DESC, userId DESC) AS rn
  FROM event_csv WHERE artist <> ''
) WHERE rn = 1)) AS row_count
