-- uses: prepare_award_analysis
SELECT row_number() OVER (ORDER BY count(*) DESC, artist)::INT AS place, artist, count(*) AS wins
FROM prepare_award_analysis WHERE winner AND artist != '(Various Artists)'
GROUP BY artist QUALIFY place <= 20
