-- uses: songs, genre_category, duration_minutes, duration_label, popularity_tier, inferred_mood, likely_live
SELECT track_row, track_id, artists, album_name, track_name, songs.popularity, explicit,
       danceability, energy, genre_category, duration_minutes, duration_label, popularity_tier,
       inferred_mood, likely_live
FROM songs
JOIN genre_category USING (track_row)
JOIN duration_minutes USING (track_row)
JOIN duration_label USING (track_row)
JOIN popularity_tier USING (track_row)
JOIN inferred_mood USING (track_row)
JOIN likely_live USING (track_row)
