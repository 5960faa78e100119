-- Played (song, artist) pairs with no catalog record of that title and artist name.
SELECT p.song, p.artist, count(*) AS plays, count(DISTINCT CASE WHEN p.userId <> '' THEN p.userId END) AS listeners
FROM activity_log p
WHERE p.page = 'NextSong' AND p.song IS NOT NULL AND p.artist IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM song_files s WHERE s.title = p.song AND s.artist_name = p.artist)
GROUP BY p.song, p.artist
