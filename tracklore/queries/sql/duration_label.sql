SELECT track_row, duration_ms,
       CASE WHEN duration_ms < 150000 THEN 'Short'
            WHEN duration_ms <= 300000 THEN 'Medium'
            WHEN duration_ms > 300000 THEN 'Long' END AS duration_label
FROM tracks_raw
