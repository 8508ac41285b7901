-- uses: clean_tracks, titled_nominations, first_token_lookup
SELECT row_number() OVER (ORDER BY track_row, award_row) - 1 AS record_id,
       clean_tracks.* EXCLUDE (track_row),
       coalesce(title, 'No Aplicable') AS title, coalesce(category, 'No Aplicable') AS category,
       coalesce(is_nominated, false) AS is_nominated, coalesce(followers, 0) AS followers
FROM clean_tracks
JOIN first_token_lookup USING (track_row)
LEFT JOIN titled_nominations ON folded_title = trim(lower(track_name), $white_space)
