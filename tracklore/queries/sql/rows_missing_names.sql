-- uses: catalog_without_nan
SELECT source_table, source_row, label,
       array_to_string([name FOR name IN json_keys(record) IF json_type(record, name) = 'NULL'], ',')
           AS missing_columns
FROM (
    SELECT 'tracks_raw' AS source_table, track_row AS source_row, track_id AS label,
           to_json(listing) AS record
    FROM catalog_without_nan listing WHERE artists IS NULL
    UNION ALL
    SELECT 'awards_raw', award_row, category, to_json(nomination)
    FROM awards_raw nomination WHERE nominee IS NULL
)
