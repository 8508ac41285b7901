-- uses: track_artist_links, partner_weights
WITH RECURSIVE reached(artist_id, origin) AS (
    SELECT artist_id, artist_id FROM track_artist_links
    UNION
    SELECT partner, origin FROM reached JOIN partner_weights USING (artist_id) WHERE origin < partner
), grouped AS (
    SELECT artist_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT artist_id, count(partner) AS partners, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size
FROM grouped LEFT JOIN partner_weights USING (artist_id) GROUP BY artist_id, group_id
