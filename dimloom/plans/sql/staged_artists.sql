-- Artist columns of every staged record.
SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM (
SELECT CASE WHEN regexp_full_match(song_id, '\s*') THEN NULL ELSE left(song_id, list_max(list_filter(range(0, length(song_id) + 1), lambda k: strlen(left(song_id, k::INTEGER)) <= 256))::INTEGER) END AS song_id,
       num_songs,
       CASE WHEN regexp_full_match(artist_id, '\s*') THEN NULL ELSE left(artist_id, list_max(list_filter(range(0, length(artist_id) + 1), lambda k: strlen(left(artist_id, k::INTEGER)) <= 256))::INTEGER) END AS artist_id,
       artist_latitude,
       artist_longitude,
       CASE WHEN regexp_full_match(artist_location, '\s*') THEN NULL ELSE left(artist_location, list_max(list_filter(range(0, length(artist_location) + 1), lambda k: strlen(left(artist_location, k::INTEGER)) <= 256))::INTEGER) END AS artist_location,
       CASE WHEN regexp_full_match(artist_name, '\s*') THEN NULL ELSE left(artist_name, list_max(list_filter(range(0, length(artist_name) + 1), lambda k: strlen(left(artist_name, k::INTEGER)) <= 256))::INTEGER) END AS artist_name,
       CASE WHEN regexp_full_match(title, '\s*') THEN NULL ELSE left(title, list_max(list_filter(range(0, length(title) + 1), lambda k: strlen(left(title, k::INTEGER)) <= 256))::INTEGER) END AS title,
       duration,
       year
FROM song_files
)
