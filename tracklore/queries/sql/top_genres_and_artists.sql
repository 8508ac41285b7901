-- uses: prepare_track_analysis
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label)::INT AS place,
       label, count(*) AS row_count
FROM prepare_track_analysis UNPIVOT (label FOR column_name IN (track_genre, artists))
GROUP BY column_name, label
QUALIFY place <= if(column_name = 'artists', 10, 20)
