-- uses: merge_catalog, songs, titled_nominations, upsert_track_updates, refresh_artist_profiles
WITH stored AS (
    SELECT * FROM merge_catalog JOIN (
        SELECT row_number() OVER (ORDER BY track_row, award_row) - 1 AS record_id, award_row
        FROM songs LEFT JOIN titled_nominations USING (folded_title)
    ) USING (record_id)
), current_songs AS (
    SELECT listed.* FROM upsert_track_updates listed LEFT JOIN keep_first USING (track_id)
    QUALIFY row_number() OVER (PARTITION BY listed.track_name, listed.artists
                               ORDER BY listed.popularity DESC, track_row NULLS LAST, track_id) = 1
), current_followers AS (
    SELECT trim(lower(fresh.artist_name), $white_space) AS artist_key, fresh.followers
    FROM refresh_artist_profiles fresh LEFT JOIN artists_raw USING (artist_id)
    QUALIFY row_number() OVER (PARTITION BY artist_key ORDER BY profile_row NULLS LAST, artist_id) = 1
), current_rows AS (
    SELECT track_id, artists, album_name, track_name, popularity, explicit, danceability, energy,
           coalesce(genre_category, 'Other') AS genre_category,
           floor(duration_ms / 60000)::BIGINT AS duration_minutes,
           CASE WHEN duration_ms < 150000 THEN 'Short' WHEN duration_ms <= 300000 THEN 'Medium'
                ELSE 'Long' END AS duration_label,
           CASE WHEN popularity <= 30 THEN 'Niche' WHEN popularity <= 70 THEN 'Moderate'
                ELSE 'Popular' END AS popularity_tier,
           CASE WHEN valence <= 0.3 THEN 'Melancholic' WHEN valence BETWEEN 0.31 AND 0.6 THEN 'Neutral'
                ELSE 'Upbeat' END AS inferred_mood,
           liveness > 0.8 AS likely_live,
           coalesce(title, 'No Aplicable') AS title, coalesce(category, 'No Aplicable') AS category,
           coalesce(is_nominated, false) AS is_nominated, coalesce(followers, 0) AS followers, award_row
    FROM current_songs
    LEFT JOIN genre_map USING (track_genre)
    LEFT JOIN current_followers ON artist_key = trim(lower(string_split(artists, ',')[1]), $white_space)
    LEFT JOIN titled_nominations ON folded_title = trim(lower(track_name), $white_space)
), unchanged AS (
    FROM current_rows INTERSECT SELECT * EXCLUDE (record_id) FROM stored
)
SELECT coalesce(record_id, (SELECT count(*) FROM stored) - 1
           + row_number() OVER (PARTITION BY record_id IS NULL ORDER BY now.track_id, now.award_row)) AS record_id,
       now.*,
       CASE WHEN stored.record_id IS NULL THEN 'inserted' WHEN unchanged.track_id IS NULL THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM current_rows now
LEFT JOIN stored ON stored.track_id = now.track_id AND stored.award_row IS NOT DISTINCT FROM now.award_row
LEFT JOIN unchanged ON unchanged.track_id = now.track_id AND unchanged.award_row IS NOT DISTINCT FROM now.award_row
