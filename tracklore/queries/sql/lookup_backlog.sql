-- uses: answered_track_calls, explode_artist_ids
WITH requests AS (
    SELECT call_id, called_at, unnest(requested_ids) AS track_id,
           call_id IN (SELECT call_id FROM answered_track_calls) AS answered
    FROM track_responses
)
SELECT track_id,
       CASE WHEN count(call_id) = 0 THEN 'never_requested'
            WHEN bool_or(answered) THEN 'no_artists' ELSE 'failed' END AS reason,
       count(DISTINCT call_id) AS calls, max(called_at) AS last_called_at
FROM (SELECT DISTINCT track_id FROM tracks_raw WHERE track_id IS NOT NULL)
ANTI JOIN explode_artist_ids USING (track_id)
LEFT JOIN requests USING (track_id)
GROUP BY track_id
