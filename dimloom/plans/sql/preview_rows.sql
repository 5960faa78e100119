-- The five catalog records with the smallest file paths.
SELECT * FROM song_files ORDER BY file_path LIMIT 5
