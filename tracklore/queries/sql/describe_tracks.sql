-- uses: listing_values
SELECT feature, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM unnest(['popularity', 'duration_ms', 'key', 'mode', 'time_signature', 'danceability', 'energy',
    'loudness', 'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo'
]) AS features(feature)
LEFT JOIN listing_values USING (feature)
GROUP BY feature
