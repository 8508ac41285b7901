-- uses: audio_feature_bins
SELECT feature, bin_no, low + bin_no * (high - low) / 30 AS bin_low,
       low + (bin_no + 1) * (high - low) / 30 AS bin_high, count(track_row) AS row_count
FROM (
    SELECT *, unnest(range(30))::INT AS bin_no
    FROM (SELECT DISTINCT feature, low, high FROM audio_feature_bins)
) LEFT JOIN audio_feature_bins USING (feature, low, high, bin_no)
GROUP BY ALL
