WITH boxed AS (
    SELECT track_genre, tempo,
           quantile_cont(tempo, [0.25, 0.5, 0.75]) OVER (PARTITION BY track_genre) AS q,
           greatest(q[1] - tempo, tempo - q[3]) <= 1.5 * (q[3] - q[1]) + 1e-9 AS inside
    FROM tracks_raw WHERE track_genre IS NOT NULL AND NOT isnan(tempo)
)
SELECT track_genre, count(*) AS row_count, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(tempo) FILTER (inside) AS whisker_low, max(tempo) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM boxed GROUP BY track_genre, q
