SELECT * RENAME (winner AS is_nominated) FROM awards_raw
