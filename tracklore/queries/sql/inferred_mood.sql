-- uses: catalog_without_nan
SELECT track_row, valence,
       CASE WHEN valence <= 0.3 THEN 'Melancholic'
            WHEN valence BETWEEN 0.31 AND 0.6 THEN 'Neutral'
            WHEN valence IS NOT NULL THEN 'Upbeat' END AS inferred_mood
FROM catalog_without_nan
