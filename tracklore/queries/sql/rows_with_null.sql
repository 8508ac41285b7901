SELECT * FROM awards_raw WHERE artist IS NULL
