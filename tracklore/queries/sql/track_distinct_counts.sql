-- uses: prepare_track_analysis
SELECT * FROM (
    SELECT count(DISTINCT COLUMNS(['artists', 'album_name', 'track_name', 'track_id', 'track_genre']))
    FROM prepare_track_analysis
) UNPIVOT (distinct_values FOR column_name IN (COLUMNS(*)))
