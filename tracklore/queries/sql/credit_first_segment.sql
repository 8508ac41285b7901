SELECT award_row, workers,
       CASE WHEN NOT regexp_matches(lower(segment), ',|$artist_roles') THEN segment END
           AS credit_first_segment
FROM (SELECT *, trim(string_split(workers, ';')[1], $white_space) AS segment FROM awards_raw)
