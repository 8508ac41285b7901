SELECT award_row, year, category, nominee,
       coalesce(artist, if(category = 'Best New Artist', nominee, NULL)) AS artist, winner
FROM awards_raw WHERE nominee IS NOT NULL
