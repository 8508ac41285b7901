SELECT * FROM (
    SELECT *, from_json(if(http_status = 200 AND json_valid(body), body, NULL),
                        '{"tracks": [{"artists": [{"id": "VARCHAR"}]}]}').tracks AS entries
    FROM track_responses
) WHERE entries IS NOT NULL
