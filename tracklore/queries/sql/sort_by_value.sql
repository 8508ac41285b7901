SELECT * FROM artists_raw ORDER BY followers DESC NULLS LAST, profile_row
