SELECT * REPLACE (if(artist = '(Various Artists)', 'Various Artists', artist) AS artist) FROM awards_raw
