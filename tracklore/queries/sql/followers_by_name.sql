SELECT trim(lower(artist_name), $white_space) AS artist_key, followers
FROM artists_raw
QUALIFY row_number() OVER (PARTITION BY artist_key ORDER BY profile_row) = 1
