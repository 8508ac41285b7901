-- uses: drop_uncredited, recover_award_artists
SELECT award_row, year, title, category, nominee,
       if(found = '(Various Artists)', 'Various Artists', found) AS artist, winner AS is_nominated
FROM (
    SELECT kept.*, coalesce(kept.artist, if(workers IS NULL, nominee, recovered.artist)) AS found
    FROM drop_uncredited kept LEFT JOIN recover_award_artists recovered USING (award_row)
)
WHERE nominee IS NOT NULL AND found IS NOT NULL
