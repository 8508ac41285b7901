-- uses: named_nominations
SELECT * REPLACE (trim(category, $white_space) AS category, trim(nominee, $white_space) AS nominee,
                  trim(artist, $white_space) AS artist)
FROM (SELECT min(award_row) AS award_row, * EXCLUDE (award_row) FROM named_nominations GROUP BY ALL)
