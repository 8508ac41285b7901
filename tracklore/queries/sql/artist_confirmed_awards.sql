-- uses: songs, titled_nominations
SELECT track_id, award_row, year, category, is_nominated
FROM songs JOIN titled_nominations USING (folded_title)
WHERE list_has_any(
    [nullif(trim(name, $white_space), '')
     FOR name IN regexp_split_to_array(lower(artists), '[;,&]| featuring ')],
    [trim(name, $white_space) FOR name IN regexp_split_to_array(lower(artist), '[;,&]| featuring ')])
