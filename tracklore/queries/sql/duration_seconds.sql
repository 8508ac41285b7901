SELECT track_row, duration_ms, duration_ms / 1000 AS duration_seconds FROM tracks_raw
