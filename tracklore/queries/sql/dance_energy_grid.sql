-- uses: audio_feature_bins
WITH placed AS (
    SELECT track_row, max(bin_no) FILTER (feature = 'danceability') AS danceability_bin,
           max(bin_no) FILTER (feature = 'energy') AS energy_bin
    FROM audio_feature_bins GROUP BY track_row
), cells AS (
    SELECT (range // 30)::INT AS danceability_bin, (range % 30)::INT AS energy_bin
    FROM range(900) WHERE EXISTS (FROM placed)
)
SELECT danceability_bin, energy_bin, count(track_row) AS row_count
FROM cells LEFT JOIN placed USING (danceability_bin, energy_bin) GROUP BY ALL
