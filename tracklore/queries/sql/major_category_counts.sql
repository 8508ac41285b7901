-- uses: prepare_award_analysis, major_categories
SELECT place, category, count(award_row) AS nominations,
       sum(count(award_row)) OVER ()::BIGINT AS total_nominations
FROM major_categories LEFT JOIN prepare_award_analysis USING (category) GROUP BY place, category
