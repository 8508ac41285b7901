-- uses: followers_by_name
SELECT track_row, artists, followers
FROM tracks_raw
LEFT JOIN followers_by_name ON artist_key = trim(lower(string_split(artists, ',')[1]), $white_space)
