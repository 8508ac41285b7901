-- uses: keep_first
SELECT *, trim(lower(track_name), $white_space) AS folded_title
FROM keep_first
QUALIFY row_number() OVER (PARTITION BY track_name, artists ORDER BY popularity DESC, track_row) = 1
