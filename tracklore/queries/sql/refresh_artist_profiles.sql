-- uses: latest_profiles
WITH kept AS (
    SELECT * EXCLUDE (profile_row) FROM artists_raw WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY profile_row) = 1
)
SELECT fresh.*,
       CASE WHEN kept.artist_id IS NULL THEN 'inserted'
            WHEN (kept.artist_name, kept.followers, kept.popularity, kept.genres) IS DISTINCT FROM
                 (fresh.artist_name, fresh.followers, fresh.popularity, fresh.genres) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM latest_profiles fresh LEFT JOIN kept USING (artist_id)
UNION ALL
SELECT *, NULL, 'kept' FROM kept ANTI JOIN latest_profiles USING (artist_id)
