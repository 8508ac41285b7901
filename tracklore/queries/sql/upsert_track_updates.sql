-- uses: keep_first
WITH valid AS (
    SELECT * FROM track_updates WHERE track_id IS NOT NULL AND removed
    UNION ALL
    SELECT * FROM track_updates
    WHERE COLUMNS(* EXCLUDE (removed)) IS NOT NULL
      AND concat(danceability, energy, loudness, speechiness, acousticness, instrumentalness,
                 liveness, valence, tempo) NOT LIKE '%nan%'
), deciding AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (track_row), NULL::BIGINT AS update_id
FROM keep_first ANTI JOIN deciding USING (track_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at, removed) FROM deciding WHERE removed IS NOT TRUE
