SELECT track_row, track_genre, coalesce(genre_category, 'Other') AS genre_category
FROM tracks_raw LEFT JOIN genre_map USING (track_genre)
