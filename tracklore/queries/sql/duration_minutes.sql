SELECT track_row, duration_ms, floor(duration_ms / 60000)::BIGINT AS duration_minutes FROM tracks_raw
