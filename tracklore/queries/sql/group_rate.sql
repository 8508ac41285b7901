SELECT category, count(*) AS row_count, count(*) FILTER (winner) AS true_count,
       100 * avg(winner::INT) AS true_pct
FROM awards_raw WHERE category IS NOT NULL GROUP BY category
