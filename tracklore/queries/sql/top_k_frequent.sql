SELECT row_number() OVER (ORDER BY count(*) DESC, track_name)::INT AS place, track_name,
       count(*) AS row_count
FROM tracks_raw WHERE track_name IS NOT NULL GROUP BY track_name QUALIFY place <= 20
