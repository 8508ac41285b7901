-- uses: credit_in_parentheses, credit_single_name, credit_first_segment, credit_by_role
SELECT award_row,
       coalesce(credit_in_parentheses, credit_single_name, credit_first_segment, credit_by_role) AS artist,
       CASE WHEN credit_in_parentheses IS NOT NULL THEN 'parentheses'
            WHEN credit_single_name IS NOT NULL THEN 'single_name'
            WHEN credit_first_segment IS NOT NULL THEN 'first_segment'
            WHEN credit_by_role IS NOT NULL THEN 'role'
            ELSE 'none' END AS found_by
FROM awards_raw
JOIN credit_in_parentheses USING (award_row)
JOIN credit_single_name USING (award_row)
JOIN credit_first_segment USING (award_row)
JOIN credit_by_role USING (award_row)
WHERE awards_raw.artist IS NULL AND awards_raw.workers IS NOT NULL
