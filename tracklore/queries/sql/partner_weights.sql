-- uses: track_artist_links
SELECT one.artist_id, other.artist_id AS partner, count(*) AS weight
FROM track_artist_links one JOIN track_artist_links other USING (track_id)
WHERE one.artist_id != other.artist_id GROUP BY ALL
