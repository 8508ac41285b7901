-- uses: listing_values
WITH features AS (
    SELECT ['popularity', 'duration_sec', 'danceability', 'energy', 'loudness', 'speechiness',
            'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo'] AS names
), pairs AS (
    SELECT feature_a, unnest(names) AS feature_b
    FROM (SELECT names, unnest(names) AS feature_a FROM features)
)
SELECT feature_a, feature_b,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
           AS correlation
FROM pairs
LEFT JOIN listing_values a ON a.feature = feature_a
LEFT JOIN listing_values b ON b.feature = feature_b AND b.track_row = a.track_row
GROUP BY ALL
