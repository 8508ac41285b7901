SELECT award_row, workers,
       CASE WHEN NOT regexp_matches(workers, '[;,]') THEN workers END AS credit_single_name
FROM awards_raw
