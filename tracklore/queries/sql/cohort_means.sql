-- uses: catalog_without_nan
SELECT feature, avg(value) FILTER (explicit) AS explicit_mean,
       avg(value) FILTER (NOT explicit) AS clean_mean
FROM unnest(['danceability', 'energy', 'acousticness', 'instrumentalness', 'valence', 'tempo'])
    AS features(feature)
LEFT JOIN (
    FROM catalog_without_nan
    UNPIVOT (value FOR feature IN (danceability, energy, acousticness, instrumentalness, valence, tempo))
) USING (feature)
GROUP BY feature
