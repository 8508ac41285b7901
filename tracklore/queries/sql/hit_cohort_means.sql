-- uses: prepare_track_analysis, listing_values
SELECT feature, avg(value) FILTER (popularity > 90) AS hit_mean,
       avg(value) FILTER (popularity <= 90) AS rest_mean
FROM unnest(['danceability', 'energy', 'acousticness', 'instrumentalness', 'valence', 'tempo'])
    AS features(feature)
LEFT JOIN listing_values USING (feature)
LEFT JOIN prepare_track_analysis USING (track_row)
GROUP BY feature
