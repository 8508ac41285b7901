-- uses: prepare_award_analysis
SELECT count(*) AS nominations, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT category) AS categories, count(DISTINCT artist) AS artists,
       count(DISTINCT nominee) AS nominees
FROM prepare_award_analysis
