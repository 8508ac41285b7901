-- uses: clean_tracks
SELECT genre_category, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM clean_tracks GROUP BY genre_category
