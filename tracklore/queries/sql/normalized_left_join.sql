-- uses: songs, titled_nominations
SELECT track_id, track_name, artists, titled_nominations.* EXCLUDE (folded_title)
FROM songs LEFT JOIN titled_nominations USING (folded_title)
