SELECT (key + 1)::INT AS place, key, count(track_row) AS row_count,
       sum(count(track_row)) OVER ()::BIGINT AS total
FROM range(12) AS scale(key) LEFT JOIN tracks_raw USING (key) GROUP BY key
