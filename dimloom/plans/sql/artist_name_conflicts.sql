-- Artist ids seen under two or more names.
SELECT artist_id, count(DISTINCT artist_name) AS names, count(*) AS records
FROM song_files WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(DISTINCT artist_name) >= 2
