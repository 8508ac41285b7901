-- uses: listing_values
WITH spans AS (
    SELECT feature, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS low, max(value) + margin AS high
    FROM listing_values GROUP BY feature
)
SELECT track_row, feature, low, high, least(floor(30 * (value - low) / (high - low)), 29)::INT AS bin_no
FROM listing_values JOIN spans USING (feature)
WHERE feature IN ('danceability', 'energy', 'acousticness', 'instrumentalness', 'valence', 'tempo')
