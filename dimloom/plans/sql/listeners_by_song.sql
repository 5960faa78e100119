-- Last write per (song, userId) in arrival order.
SELECT song, CAST(userId AS INTEGER) AS userId, firstName, lastName FROM (
  SELECT *, row_number() OVER (PARTITION BY song, CAST(userId AS INTEGER) ORDER BY csv_file DESC, CAST(ts AS DOUBLE) DESC, CAST(sessionId AS DOUBLE) DESC, CAST(itemInSession AS DOUBLE) DESC, artist DESC, auth DESC, firstName DESC, gender DESC, lastName DESC, length DESC, level DESC, location DESC, method DESC, page DESC, registration DESC, song DESC, status DESC, userId DESC) AS rn
  FROM event_csv WHERE artist <> ''
) WHERE rn = 1
