SELECT track_row, popularity,
       CASE WHEN popularity <= 30 THEN 'Niche'
            WHEN popularity <= 70 THEN 'Moderate'
            WHEN popularity > 70 THEN 'Popular' END AS popularity_tier
FROM tracks_raw
