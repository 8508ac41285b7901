-- uses: merge_catalog
SELECT category, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM merge_catalog WHERE category != 'No Aplicable' GROUP BY category
