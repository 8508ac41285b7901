-- uses: prepare_award_analysis
SELECT year, count(*) AS nominations FROM prepare_award_analysis WHERE year IS NOT NULL GROUP BY year
