SELECT track_genre, count(*) AS row_count FROM tracks_raw WHERE track_genre IS NOT NULL GROUP BY ALL
