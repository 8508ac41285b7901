-- uses: answered_track_calls
WITH answers AS (
    SELECT called_at, unnest(requested_ids) AS track_id, unnest(entries) AS entry
    FROM answered_track_calls
), mentions AS (
    SELECT called_at, track_id, unnest(entry.artists).id AS artist_id,
           generate_subscripts(entry.artists, 1)::INT AS credit_no
    FROM answers
)
SELECT * FROM mentions WHERE artist_id != ''
