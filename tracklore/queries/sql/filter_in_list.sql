-- uses: major_categories
SELECT * FROM awards_raw SEMI JOIN major_categories USING (category)
