-- uses: drop_incomplete_rows, prepare_track_analysis, named_nominations, prepare_award_analysis
SELECT 'tracks_raw' AS source_table, 'track_id' AS compared_on, count(*) AS row_count,
       count(*) - count(DISTINCT track_id) AS surplus_rows
FROM drop_incomplete_rows
UNION ALL
SELECT 'tracks_raw', 'whole_row', count(*), count(*) - (SELECT count(*) FROM prepare_track_analysis)
FROM drop_incomplete_rows
UNION ALL
SELECT 'awards_raw', 'whole_row', count(*), count(*) - (SELECT count(*) FROM prepare_award_analysis)
FROM named_nominations
