SELECT * FROM awards_raw ORDER BY award_row LIMIT 5
