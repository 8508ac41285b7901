WITH segments AS (
    SELECT award_row, winner, unnest(string_split(string_split(workers, '(')[1], ';')) AS segment
    FROM awards_raw
), credited AS (
    SELECT award_row, winner,
           trim(unnest(regexp_split_to_array(regexp_replace(segment, ',[^,]*$', ''), '[,&]')),
                $white_space) AS person,
           trim(lower(regexp_extract(segment, ',([^,]*)$', 1)), $white_space) AS stated
    FROM segments
)
SELECT person, if(stated = '', 'unstated', stated) AS role, count(DISTINCT award_row) AS nominations,
       count(DISTINCT award_row) FILTER (winner) AS wins
FROM credited WHERE person != '' GROUP BY ALL
