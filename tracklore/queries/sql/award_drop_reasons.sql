-- uses: recover_award_artists
SELECT award_row,
       CASE WHEN nominee IS NULL THEN 'no_nominee'
            WHEN raw.artist IS NULL AND workers IS NULL AND excluded.category IS NOT NULL THEN 'excluded_category'
            WHEN found_by = 'none' THEN 'no_artist' ELSE 'kept' END AS outcome,
       CASE WHEN outcome != 'kept' THEN NULL WHEN raw.artist IS NOT NULL THEN 'artist'
            ELSE coalesce(found_by, 'nominee') END AS artist_from
FROM awards_raw raw
LEFT JOIN recover_award_artists USING (award_row)
LEFT JOIN excluded_categories excluded ON excluded.category = raw.category
