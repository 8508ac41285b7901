SELECT award_row, year, category, nominee, artist, winner FROM awards_raw
