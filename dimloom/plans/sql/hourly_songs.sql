-- First record per song id; duration rounded half away from zero.
SELECT song_id AS songid, title, artist_id AS artistid, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn FROM song_files WHERE song_id IS NOT NULL
) WHERE rn = 1
