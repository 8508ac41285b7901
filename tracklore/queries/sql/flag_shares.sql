-- uses: prepare_track_analysis, prepare_award_analysis
SELECT *, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS share_pct
FROM (
    SELECT 'tracks_raw' AS source_table, 'explicit' AS flag, explicit AS flag_value
    FROM prepare_track_analysis
    UNION ALL
    SELECT 'awards_raw', 'winner', winner FROM prepare_award_analysis WHERE winner IS NOT NULL
) GROUP BY source_table, flag, flag_value
