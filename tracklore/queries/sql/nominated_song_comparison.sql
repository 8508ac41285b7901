-- uses: clean_tracks, titled_nominations, first_token_lookup
SELECT genre_category, coalesce(status, 'none') AS award_status, count(*) AS songs,
       avg(popularity) AS mean_popularity, avg(danceability) AS mean_danceability,
       avg(energy) AS mean_energy, median(coalesce(followers, 0)::DOUBLE) AS median_followers
FROM clean_tracks
JOIN first_token_lookup USING (track_row)
LEFT JOIN (
    SELECT folded_title, if(bool_or(is_nominated), 'won', 'nominated') AS status
    FROM titled_nominations GROUP BY folded_title
) ON folded_title = trim(lower(track_name), $white_space)
GROUP BY ALL
