-- uses: songs, keep_first, upsert_track_updates
WITH updated AS (
    SELECT listed.* FROM upsert_track_updates listed LEFT JOIN keep_first USING (track_id)
    QUALIFY row_number() OVER (PARTITION BY listed.track_name, listed.artists
                               ORDER BY listed.popularity DESC, track_row NULLS LAST, track_id) = 1
)
SELECT track_name, artists,
       CASE WHEN songs.track_id IS NULL THEN 'added' WHEN updated.track_id IS NULL THEN 'dropped'
            WHEN songs.track_id != updated.track_id THEN 'replaced' ELSE 'rescored' END AS change_kind,
       songs.track_id AS old_track_id, updated.track_id AS new_track_id,
       songs.popularity AS old_popularity, updated.popularity AS new_popularity
FROM songs FULL JOIN updated USING (track_name, artists)
WHERE old_track_id IS DISTINCT FROM new_track_id OR old_popularity != new_popularity
