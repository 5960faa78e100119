-- Song ids with two or more distinct versions.
SELECT song_id, count(*) AS records,
       count(DISTINCT (title, artist_id, year, duration)) AS versions
FROM song_files WHERE song_id IS NOT NULL GROUP BY song_id
HAVING count(DISTINCT (title, artist_id, year, duration)) >= 2
