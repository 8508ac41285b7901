SELECT * FROM awards_raw WHERE nominee IS NOT NULL
