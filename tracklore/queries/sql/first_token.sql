SELECT track_row, artists, string_split(artists, ',')[1] AS first_token FROM tracks_raw
