WITH listed AS (
    SELECT track_id, track_genre, count(*) OVER (PARTITION BY track_genre) AS tracks
    FROM tracks_raw WHERE track_id IS NOT NULL GROUP BY track_id, track_genre
)
SELECT a.track_genre AS genre_a, b.track_genre AS genre_b, a.tracks AS tracks_a, b.tracks AS tracks_b,
       count(*) AS shared_tracks, count(*) / (tracks_a + tracks_b - count(*)) AS overlap
FROM listed a JOIN listed b USING (track_id)
WHERE genre_a < genre_b GROUP BY genre_a, genre_b, tracks_a, tracks_b
