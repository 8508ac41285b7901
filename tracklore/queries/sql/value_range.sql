SELECT min(year) AS min_value, max(year) AS max_value FROM awards_raw
