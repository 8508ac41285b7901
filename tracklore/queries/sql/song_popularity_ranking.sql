-- uses: clean_tracks
SELECT track_id, genre_category, popularity,
       row_number() OVER (ORDER BY popularity DESC, track_row) AS overall_place,
       row_number() OVER (PARTITION BY genre_category ORDER BY popularity DESC, track_row)
           AS category_place,
       100 * (rank() OVER (ORDER BY popularity) - 1) / count(*) OVER () AS less_popular_pct
FROM clean_tracks
