-- uses: flatten_artist_profiles
WITH daily AS (
    SELECT artist_id, called_at::DATE AS fetched_on, followers
    FROM flatten_artist_profiles WHERE followers IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist_id, fetched_on ORDER BY called_at DESC, call_id DESC, entry_no DESC) = 1
)
SELECT *, (fetched_on - lag(fetched_on) OVER history)::INT AS days_since,
       followers - lag(followers) OVER history AS gain,
       100 * gain::DOUBLE / nullif(lag(followers) OVER history, 0) AS gain_pct
FROM daily WINDOW history AS (PARTITION BY artist_id ORDER BY fetched_on)
