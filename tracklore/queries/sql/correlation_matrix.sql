-- uses: catalog_without_nan
WITH present AS (
    SELECT track_row, feature, value
    FROM catalog_without_nan
    UNPIVOT (value FOR feature IN (danceability, energy, acousticness, instrumentalness, valence, tempo))
), features AS (
    SELECT ['danceability', 'energy', 'acousticness', 'instrumentalness', 'valence', 'tempo'] AS names
), pairs AS (
    SELECT feature_a, unnest(names) AS feature_b
    FROM (SELECT names, unnest(names) AS feature_a FROM features)
)
SELECT feature_a, feature_b,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
           AS correlation,
       count(a.value) AS row_count
FROM pairs
LEFT JOIN (present a JOIN present b USING (track_row)) ON a.feature = feature_a AND b.feature = feature_b
GROUP BY ALL
