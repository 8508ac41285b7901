SELECT award_row, workers,
       CASE WHEN len(found) > 0
            THEN array_to_string([trim(person, $white_space) FOR person IN found], ', ')
       END AS credit_by_role
FROM (
    SELECT *, regexp_extract_all(
        workers, '(?i)([^;]+?)[' || $white_space || ']*,[' || $white_space || ']*(?:$artist_roles)', 1
    ) AS found
    FROM awards_raw
)
