SELECT award_row, nominee, trim(nominee, $white_space) AS strip_text FROM awards_raw
