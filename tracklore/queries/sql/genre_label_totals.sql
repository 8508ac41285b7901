-- uses: clean_tracks
SELECT coalesce(COLUMNS(['genre_category', 'popularity_tier', 'inferred_mood']), 'All'),
       * EXCLUDE (genre_category, popularity_tier, inferred_mood)
FROM (
    SELECT genre_category, popularity_tier, inferred_mood, count(*) AS songs,
           avg(danceability) AS mean_danceability, avg(energy) AS mean_energy,
           100 * avg(explicit::INT) AS explicit_pct, 100 * avg(likely_live::INT) AS live_pct
    FROM clean_tracks GROUP BY CUBE (genre_category, popularity_tier, inferred_mood)
) WHERE songs > 0
