-- uses: prepare_award_analysis, major_categories
SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY count(*) DESC, artist)::INT AS place,
       artist, count(*) AS row_count
FROM (
    SELECT artist, winner, unnest(['nominations', 'wins']) AS ranking
    FROM prepare_award_analysis SEMI JOIN major_categories USING (category)
)
WHERE artist IS NOT NULL AND (ranking = 'nominations' OR winner)
GROUP BY ranking, artist QUALIFY place <= 10
