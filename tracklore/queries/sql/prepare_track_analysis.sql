-- uses: drop_incomplete_rows
SELECT min(track_row) AS track_row, * EXCLUDE (track_row), duration_ms / 1000 AS duration_sec
FROM drop_incomplete_rows GROUP BY ALL
