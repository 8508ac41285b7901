SELECT min(award_row) AS award_row, * EXCLUDE (award_row) FROM awards_raw GROUP BY ALL
