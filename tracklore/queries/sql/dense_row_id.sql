-- uses: clean_awards
SELECT row_number() OVER (ORDER BY award_row) - 1 AS record_id, * FROM clean_awards
