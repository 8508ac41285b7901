-- uses: catalog_without_nan
WITH charted AS (
    FROM catalog_without_nan UNPIVOT (value FOR feature IN (loudness, speechiness, liveness))
), spans AS (
    SELECT feature, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS low, max(value) + margin AS high
    FROM charted GROUP BY feature
), binned AS (
    SELECT feature, value, least(floor(30 * (value - low) / (high - low)), 29) AS bin_no
    FROM charted JOIN spans USING (feature)
)
SELECT feature, bin_no::INT AS bin_no, low + bin_no * (high - low) / 30 AS bin_low,
       low + (bin_no + 1) * (high - low) / 30 AS bin_high, count(value) AS row_count
FROM (SELECT *, unnest(range(30)) AS bin_no FROM spans) LEFT JOIN binned USING (feature, bin_no)
GROUP BY ALL
