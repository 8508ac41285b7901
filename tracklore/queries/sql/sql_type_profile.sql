-- uses: merge_catalog
WITH lengths AS (
    FROM (
        SELECT max(length(COLUMNS(['track_id', 'artists', 'album_name', 'track_name', 'genre_category',
            'duration_label', 'popularity_tier', 'inferred_mood', 'title', 'category'])))::INT
        FROM merge_catalog
    ) UNPIVOT (max_length FOR column_name IN (COLUMNS(*)))
)
SELECT column_no::INT AS column_no, column_name, max_length,
       CASE WHEN column_name IN ('record_id', 'popularity', 'duration_minutes', 'followers') THEN 'BIGINT'
            WHEN column_name IN ('danceability', 'energy') THEN 'FLOAT'
            WHEN column_name IN ('explicit', 'likely_live', 'is_nominated') THEN 'BOOLEAN'
            WHEN max_length > 255 THEN 'TEXT' ELSE 'VARCHAR(255)' END AS sql_type
FROM unnest(['record_id', 'track_id', 'artists', 'album_name', 'track_name', 'popularity', 'explicit',
    'danceability', 'energy', 'genre_category', 'duration_minutes', 'duration_label',
    'popularity_tier', 'inferred_mood', 'likely_live', 'title', 'category', 'is_nominated',
    'followers']) WITH ORDINALITY AS layout(column_name, column_no)
LEFT JOIN lengths USING (column_name)
