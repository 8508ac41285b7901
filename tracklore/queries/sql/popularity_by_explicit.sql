-- uses: prepare_track_analysis
WITH boxed AS (
    SELECT explicit, popularity::DOUBLE AS value,
           quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY explicit) AS q,
           greatest(q[1] - value, value - q[3]) <= 1.5 * (q[3] - q[1]) + 1e-9 AS inside
    FROM prepare_track_analysis
)
SELECT explicit, count(*) AS row_count, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM boxed GROUP BY explicit, q
