SELECT * REPLACE (if(artist IS NULL AND workers IS NULL, nominee, artist) AS artist) FROM awards_raw
