SELECT row_number() OVER (ORDER BY followers DESC, artist_name NULLS LAST)::INT AS place,
       artist_name, followers, followers / 1000000 AS followers_millions
FROM artists_raw WHERE followers IS NOT NULL QUALIFY place <= 10
