-- uses: catalog_without_nan
SELECT track_row, popularity, duration_ms, danceability, energy, loudness, speechiness, acousticness,
       instrumentalness, liveness, valence, tempo
FROM catalog_without_nan
