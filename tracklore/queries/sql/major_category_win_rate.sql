-- uses: prepare_award_analysis, major_categories
SELECT row_number() OVER (ORDER BY win_pct DESC NULLS LAST, artist)::INT AS place, *
FROM (
    SELECT artist, count(*) AS nominations, count(*) FILTER (winner) AS wins,
           100 * wins / nullif(count(winner), 0) AS win_pct
    FROM prepare_award_analysis SEMI JOIN major_categories USING (category)
    WHERE artist IS NOT NULL GROUP BY artist ORDER BY nominations DESC, artist LIMIT 10
)
