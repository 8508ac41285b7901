-- uses: songs
SELECT * EXCLUDE (folded_title) FROM songs ORDER BY track_row
