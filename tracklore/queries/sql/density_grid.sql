WITH spread AS (
    SELECT track_row,
           valence - min(valence) OVER () AS x, max(valence) OVER () - min(valence) OVER () AS width,
           tempo - min(tempo) OVER () AS y, max(tempo) OVER () - min(tempo) OVER () AS height
    FROM tracks_raw WHERE NOT isnan(valence) AND NOT isnan(tempo)
), placed AS (
    SELECT track_row, if(width = 0, 10, least(floor(20 * x / width), 19)) AS valence_bin,
           if(height = 0, 10, least(floor(20 * y / height), 19)) AS tempo_bin
    FROM spread
), cells AS (
    SELECT (range // 20)::INT AS valence_bin, (range % 20)::INT AS tempo_bin
    FROM range(400) WHERE EXISTS (FROM placed)
)
SELECT valence_bin, tempo_bin, count(track_row) AS row_count
FROM cells LEFT JOIN placed USING (valence_bin, tempo_bin) GROUP BY ALL
