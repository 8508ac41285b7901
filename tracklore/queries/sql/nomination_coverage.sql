-- uses: songs, titled_nominations
WITH song_names AS (
    SELECT track_id, trim(unnest(regexp_split_to_array(lower(artists), '[;,&]| featuring ')), $white_space) AS name
    FROM songs
), nominated_names AS (
    SELECT award_row, trim(unnest(regexp_split_to_array(lower(artist), '[;,&]| featuring ')), $white_space) AS name
    FROM titled_nominations
), own_songs AS (
    SELECT award_row, songs.*,
           CASE nomination.folded_title WHEN songs.folded_title THEN 1
                WHEN trim(lower(album_name), $white_space) THEN 2
                WHEN trim(lower(artist), $white_space) THEN 3 END AS rule
    FROM (SELECT DISTINCT award_row, track_id FROM song_names JOIN nominated_names USING (name) WHERE name != '')
    JOIN songs USING (track_id) JOIN titled_nominations nomination USING (award_row)
    QUALIFY rule = min(rule) OVER (PARTITION BY award_row)
)
SELECT award_row, coalesce(['song', 'album', 'artist'][min(rule)], 'none') AS refers_to, count(track_id) AS songs,
       first(track_id ORDER BY popularity DESC, track_row) AS top_track_id,
       bool_or(nomination.folded_title IN (SELECT folded_title FROM songs)) AS in_merged
FROM titled_nominations nomination LEFT JOIN own_songs USING (award_row)
GROUP BY award_row
