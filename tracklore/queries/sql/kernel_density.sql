WITH points AS (
    SELECT unnest(range(200))::INT AS point_no, min(popularity) AS low, max(popularity) AS high,
           stddev_samp(popularity) * pow(count(popularity), -0.2) AS h
    FROM artists_raw HAVING low < high
)
SELECT point_no, low + point_no * (high - low) / 199 AS x,
       (SELECT avg(exp(-pow((x - popularity) / h, 2) / 2)) FROM artists_raw)
           / (h * sqrt(2 * pi())) AS density
FROM points
