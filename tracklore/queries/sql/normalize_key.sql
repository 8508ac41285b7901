SELECT track_row, track_name, trim(lower(track_name), $white_space) AS normalize_key FROM tracks_raw
