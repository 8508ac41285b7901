WITH bins AS (
    SELECT unnest(range(50))::INT AS bin_no, if(min(popularity) = max(popularity), 0.5e0, 0) AS margin,
           min(popularity) - margin AS low, max(popularity) + margin AS high
    FROM artists_raw HAVING count(popularity) > 0
)
SELECT bin_no, low + bin_no * (high - low) / 50 AS bin_low,
       low + (bin_no + 1) * (high - low) / 50 AS bin_high,
       (SELECT count(popularity) FROM artists_raw
        WHERE least(floor(50 * (popularity - low) / (high - low)), 49) = bin_no) AS row_count
FROM bins
