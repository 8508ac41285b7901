-- uses: prepare_track_analysis
SELECT * FROM (
    SELECT track_row,
           COLUMNS(* EXCLUDE (track_row, track_id, artists, album_name, track_name, explicit,
                              track_genre))::DOUBLE
    FROM prepare_track_analysis
) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (track_row))))
