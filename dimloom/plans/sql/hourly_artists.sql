-- First record per artist id; coordinates rounded half away from zero.
SELECT artist_id AS artistid, artist_name AS name, artist_location AS location,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS lattitude, CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn FROM song_files WHERE artist_id IS NOT NULL
) WHERE rn = 1
