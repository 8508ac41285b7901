-- uses: songs, clean_awards, followers_by_name
WITH credited AS (
    SELECT DISTINCT track_row, track_id, popularity,
           trim(lower(unnest(regexp_split_to_array(artists, '[;,]'))), $white_space) AS artist_key
    FROM songs
), records AS (
    SELECT trim(lower(artist), $white_space) AS artist_key, count(*) AS nominations,
           count(*) FILTER (is_nominated) AS wins
    FROM clean_awards GROUP BY ALL
)
SELECT artist_key, count(*) AS songs, avg(popularity) AS mean_popularity,
       first(track_id ORDER BY popularity DESC, track_row) AS top_track_id, followers,
       coalesce(nominations, 0) AS nominations, coalesce(wins, 0) AS wins
FROM credited LEFT JOIN followers_by_name USING (artist_key) LEFT JOIN records USING (artist_key)
WHERE artist_key != '' GROUP BY ALL
