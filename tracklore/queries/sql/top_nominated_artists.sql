-- uses: prepare_award_analysis
SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY count(*) DESC, artist)::INT AS place,
       artist, count(*) AS nominations
FROM (SELECT artist, unnest(['all', 'named']) AS ranking FROM prepare_award_analysis)
WHERE artist IS NOT NULL AND (ranking = 'all' OR artist != '(Various Artists)')
GROUP BY ranking, artist QUALIFY place <= if(ranking = 'all', 10, 20)
