-- uses: latest_profiles, explode_artist_ids
SELECT * EXCLUDE (fetched_at) FROM latest_profiles
WHERE artist_id IN (SELECT artist_id FROM explode_artist_ids SEMI JOIN tracks_raw USING (track_id))
