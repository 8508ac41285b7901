-- uses: catalog_without_nan
WITH of_tracks AS (
    SELECT {kind: typeof(any_value(COLUMNS(* EXCLUDE (track_row)))), size: count(*),
            present: count(COLUMNS(* EXCLUDE (track_row)))}
    FROM catalog_without_nan
), of_awards AS (
    SELECT {kind: typeof(any_value(COLUMNS(* EXCLUDE (award_row)))), size: count(*),
            present: count(COLUMNS(* EXCLUDE (award_row)))}
    FROM awards_raw
)
SELECT source_table, column_name, replace(lower(facts.kind), 'varchar', 'string') AS data_type,
       facts.size AS row_count, facts.present AS present, facts.size - facts.present AS missing
FROM (
    SELECT 'tracks_raw' AS source_table, * FROM of_tracks UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'awards_raw', * FROM of_awards UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
)
