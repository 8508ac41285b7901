SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INT AS place, category,
       count(*) AS nominations
FROM awards_raw WHERE nominee IS NOT NULL AND category IS NOT NULL AND artist IS NULL
GROUP BY category QUALIFY place <= 10
