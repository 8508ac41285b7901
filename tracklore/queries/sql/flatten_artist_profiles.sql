WITH answers AS (
    SELECT DISTINCT call_id, called_at, from_json(
        if(http_status = 200 AND json_valid(body), body, NULL),
        '{"artists": [{"id": "VARCHAR", "name": "VARCHAR", "followers": {"total": "BIGINT"},
                       "popularity": "BIGINT", "genres": ["VARCHAR"]}]}').artists AS entries
    FROM artist_responses
)
SELECT call_id, entry_no, called_at, entry.id AS artist_id, entry.name AS artist_name,
       entry.followers.total AS followers, entry.popularity AS popularity,
       coalesce(list_aggregate(entry.genres, 'string_agg', ', '), '') AS genres
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS entry_no FROM answers)
WHERE entry.id != ''
