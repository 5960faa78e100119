-- First eligible catalog record per artist id, by file path.
SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn
  FROM song_files
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
) WHERE rn = 1
