-- uses: prepare_track_analysis, listing_values
SELECT feature, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM unnest(['popularity', 'duration_sec', 'danceability', 'energy', 'acousticness',
    'instrumentalness', 'valence', 'tempo']) AS features(feature)
LEFT JOIN (
    SELECT feature, value FROM listing_values JOIN prepare_track_analysis USING (track_row)
    WHERE popularity > 90
) USING (feature)
GROUP BY feature
