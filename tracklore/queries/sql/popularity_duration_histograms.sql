-- uses: listing_values
WITH charted AS (
    SELECT * FROM listing_values WHERE feature = 'popularity' OR feature = 'duration_sec' AND value < 600
), spans AS (
    SELECT feature, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS low, max(value) + margin AS high
    FROM charted GROUP BY feature
), binned AS (
    SELECT feature, value, least(floor(50 * (value - low) / (high - low)), 49) AS bin_no
    FROM charted JOIN spans USING (feature)
)
SELECT feature, bin_no::INT AS bin_no, low + bin_no * (high - low) / 50 AS bin_low,
       low + (bin_no + 1) * (high - low) / 50 AS bin_high, count(value) AS row_count
FROM (SELECT *, unnest(range(50)) AS bin_no FROM spans) LEFT JOIN binned USING (feature, bin_no)
GROUP BY ALL
