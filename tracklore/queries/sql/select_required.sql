SELECT artist_name, followers FROM artists_raw
