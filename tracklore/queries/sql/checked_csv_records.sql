-- uses: null_markers
WITH split AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1 AS record_no,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM track_csv
), nulled AS (
    SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY record_no) AS header,
           [if(field IN markers, NULL, field) FOR field IN fields[-20:]] AS f,
           ['track_id', 'artists', 'album_name', 'track_name', 'popularity', 'duration_ms', 'explicit',
            'danceability', 'energy', 'key', 'loudness', 'mode', 'speechiness', 'acousticness',
            'instrumentalness', 'liveness', 'valence', 'tempo', 'time_signature', 'track_genre'] AS wanted
    FROM (SELECT *, (SELECT list(marker) FROM null_markers) AS markers FROM split)
)
SELECT file_name, record_no,
       CASE WHEN header != wanted AND header != [''] || wanted THEN 'bad_header'
            WHEN record_no = 0 THEN 'header'
            WHEN len(fields) != len(header) THEN 'wrong_field_count'
            WHEN lower(f[7]) NOT IN ('true', 'false')
              OR false IN [regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
                           FOR v IN list_select(f, [5, 6, 10, 12, 19]) IF v IS NOT NULL]
              OR false IN [regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           FOR v IN list_select(f, [8, 9, 11, 13, 14, 15, 16, 17, 18])] THEN 'bad_value'
            ELSE 'accepted' END AS verdict,
       list_count(f) < 20 AS incomplete,
       f[1] AS track_id, f[2] AS artists, f[3] AS album_name, f[4] AS track_name,
       try_cast(f[5] AS BIGINT) AS popularity, try_cast(f[6] AS BIGINT) AS duration_ms,
       try_cast(f[7] AS BOOLEAN) AS explicit, try_cast(f[8] AS DOUBLE) AS danceability,
       try_cast(f[9] AS DOUBLE) AS energy, try_cast(f[10] AS BIGINT) AS key,
       try_cast(f[11] AS DOUBLE) AS loudness, try_cast(f[12] AS BIGINT) AS mode,
       try_cast(f[13] AS DOUBLE) AS speechiness, try_cast(f[14] AS DOUBLE) AS acousticness,
       try_cast(f[15] AS DOUBLE) AS instrumentalness, try_cast(f[16] AS DOUBLE) AS liveness,
       try_cast(f[17] AS DOUBLE) AS valence, try_cast(f[18] AS DOUBLE) AS tempo,
       try_cast(f[19] AS BIGINT) AS time_signature, f[20] AS track_genre
FROM nulled
