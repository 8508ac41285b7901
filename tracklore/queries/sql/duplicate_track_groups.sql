WITH RECURSIVE named AS (
    SELECT DISTINCT track_id, trim(lower(track_name), $white_space) AS title,
           trim(lower(artists), $white_space) AS credit
    FROM tracks_raw WHERE track_id IS NOT NULL
), linked AS (
    SELECT one.track_id, other.track_id AS twin
    FROM named one JOIN named other USING (title, credit) WHERE title != '' AND credit != ''
), reached(track_id, origin) AS (
    SELECT track_id, track_id FROM named
    UNION
    SELECT twin, origin FROM reached JOIN linked USING (track_id) WHERE origin < twin
)
SELECT track_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY track_id
