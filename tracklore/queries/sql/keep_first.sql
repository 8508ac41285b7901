-- uses: drop_incomplete_rows
SELECT * FROM drop_incomplete_rows
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY track_row) = 1
