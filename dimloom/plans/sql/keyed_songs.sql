-- First eligible catalog record per song id, by file path.
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn
  FROM song_files
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
) WHERE rn = 1
