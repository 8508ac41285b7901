SELECT DISTINCT track_id FROM tracks_raw WHERE track_id IS NOT NULL
