-- uses: merge_catalog
SELECT if(genre_category IN ('Pop', 'Electronic/Dance', 'Rock/Metal', 'Global Sounds'),
          genre_category, 'Others') AS genre_group,
       count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM merge_catalog GROUP BY genre_group
