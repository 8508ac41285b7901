SELECT * FROM awards_raw WHERE winner AND artist != '(Various Artists)'
