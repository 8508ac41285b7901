WITH states AS (
    SELECT track_id, changed_at, if(removed, 'withdrawn', popularity::VARCHAR) AS state
    FROM track_updates WHERE track_id IS NOT NULL AND state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY track_id ORDER BY changed_at)
)
SELECT track_id, try_cast(state AS BIGINT) AS popularity, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY track_id ORDER BY changed_at) AS valid_to
FROM changes QUALIFY state != 'withdrawn'
