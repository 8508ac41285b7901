-- uses: flatten_artist_profiles
SELECT artist_id, artist_name, followers, popularity, genres, called_at AS fetched_at
FROM flatten_artist_profiles
QUALIFY row_number() OVER (
    PARTITION BY artist_id ORDER BY called_at DESC, call_id DESC, entry_no DESC) = 1
