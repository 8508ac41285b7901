-- uses: prepare_track_analysis, top_genres_and_artists
SELECT * FROM prepare_track_analysis
WHERE track_genre IN (SELECT label FROM top_genres_and_artists WHERE column_name = 'track_genre')
