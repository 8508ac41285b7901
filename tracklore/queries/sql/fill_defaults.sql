SELECT * REPLACE (coalesce(title, 'No Aplicable') AS title,
                  coalesce(category, 'No Aplicable') AS category, coalesce(winner, false) AS winner)
FROM awards_raw
