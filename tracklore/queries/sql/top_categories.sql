-- uses: prepare_award_analysis
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INT AS place, category,
       count(*) AS nominations
FROM prepare_award_analysis WHERE category IS NOT NULL
GROUP BY category QUALIFY place <= 20
