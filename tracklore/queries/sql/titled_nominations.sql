-- uses: clean_awards
SELECT *, trim(lower(nominee), $white_space) AS folded_title FROM clean_awards
