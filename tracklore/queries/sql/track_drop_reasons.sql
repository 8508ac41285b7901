-- uses: drop_incomplete_rows
WITH exact_copy AS (
    SELECT *, min(track_row) OVER (
        PARTITION BY track_id, artists, album_name, track_name, popularity, duration_ms, explicit,
            danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness,
            liveness, valence, tempo, time_signature, track_genre) AS winner
    FROM drop_incomplete_rows
), repeated_id AS (
    SELECT * REPLACE (min(track_row) OVER (PARTITION BY track_id) AS winner)
    FROM exact_copy WHERE track_row = winner
), same_core AS (
    SELECT * REPLACE (min(track_row) OVER (
        PARTITION BY track_name, artists, danceability, energy, explicit, popularity, track_genre
    ) AS winner)
    FROM repeated_id WHERE track_row = winner
), other_version AS (
    SELECT * REPLACE (first(track_row) OVER (
        PARTITION BY track_name, artists ORDER BY popularity DESC, track_row) AS winner)
    FROM same_core WHERE track_row = winner
)
SELECT track_row, 'incomplete' AS outcome, NULL::BIGINT AS lost_to_row
FROM tracks_raw ANTI JOIN drop_incomplete_rows USING (track_row)
UNION ALL SELECT track_row, 'exact_copy', winner FROM exact_copy WHERE track_row != winner
UNION ALL SELECT track_row, 'repeated_id', winner FROM repeated_id WHERE track_row != winner
UNION ALL SELECT track_row, 'same_core', winner FROM same_core WHERE track_row != winner
UNION ALL SELECT track_row, 'other_version', winner FROM other_version WHERE track_row != winner
UNION ALL SELECT track_row, 'kept', NULL FROM other_version WHERE track_row = winner
