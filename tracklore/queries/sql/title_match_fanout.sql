-- uses: songs, titled_nominations
SELECT folded_title, count(DISTINCT track_id) AS songs, count(DISTINCT award_row) AS nominations,
       count(DISTINCT award_row) FILTER (is_nominated) AS wins, count(*) AS merged_rows
FROM songs JOIN titled_nominations USING (folded_title) GROUP BY folded_title
