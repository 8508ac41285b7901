-- uses: drop_incomplete_rows
SELECT * FROM drop_incomplete_rows
QUALIFY row_number() OVER (PARTITION BY track_name, artists ORDER BY popularity DESC, track_row) = 1
