SELECT award_row, workers, regexp_extract_all(workers, '\((.*?)\)', 1)[1] AS credit_in_parentheses
FROM awards_raw
