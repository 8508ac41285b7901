-- uses: partner_weights
WITH RECURSIVE totals AS (
    SELECT artist_id, sum(weight)::BIGINT AS total_weight, count(*) OVER () AS artists
    FROM partner_weights GROUP BY artist_id
), scores(iteration, artist_id, score) AS (
    SELECT 0, artist_id, 1 / artists FROM totals
    UNION ALL
    SELECT iteration + 1, partner, 0.15 / artists + 0.85 * sum(score * weight / total_weight)
    FROM scores JOIN partner_weights USING (artist_id) JOIN totals USING (artist_id)
    WHERE iteration < 20 GROUP BY iteration, partner, artists
)
SELECT artist_id, total_weight, score FROM scores JOIN totals USING (artist_id) WHERE iteration = 20
