SELECT * FROM (SELECT count(DISTINCT COLUMNS(['category', 'artist', 'nominee'])) FROM awards_raw)
UNPIVOT (distinct_values FOR column_name IN (COLUMNS(*)))
