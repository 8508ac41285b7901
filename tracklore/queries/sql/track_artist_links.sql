-- uses: explode_artist_ids
SELECT track_id, artist_id, min(credit_no) AS credit_no
FROM explode_artist_ids WHERE track_id != '' GROUP BY ALL
