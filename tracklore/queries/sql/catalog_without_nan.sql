-- NaN is recognised by its text: Parquet statistics leave it out, so DuckDB may fold isnan() away.
SELECT * REPLACE (
    if(danceability::VARCHAR LIKE '%nan', NULL, danceability) AS danceability,
    if(energy::VARCHAR LIKE '%nan', NULL, energy) AS energy,
    if(loudness::VARCHAR LIKE '%nan', NULL, loudness) AS loudness,
    if(speechiness::VARCHAR LIKE '%nan', NULL, speechiness) AS speechiness,
    if(acousticness::VARCHAR LIKE '%nan', NULL, acousticness) AS acousticness,
    if(instrumentalness::VARCHAR LIKE '%nan', NULL, instrumentalness) AS instrumentalness,
    if(liveness::VARCHAR LIKE '%nan', NULL, liveness) AS liveness,
    if(valence::VARCHAR LIKE '%nan', NULL, valence) AS valence,
    if(tempo::VARCHAR LIKE '%nan', NULL, tempo) AS tempo)
FROM tracks_raw
