SELECT feature, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM unnest(['followers', 'popularity']) AS features(feature)
LEFT JOIN (
    SELECT feature, value::DOUBLE AS value
    FROM artists_raw UNPIVOT (value FOR feature IN (followers, popularity))
) USING (feature)
GROUP BY feature
