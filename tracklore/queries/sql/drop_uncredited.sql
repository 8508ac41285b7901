SELECT * FROM awards_raw
WHERE (artist IS NULL AND workers IS NULL AND category IN (FROM excluded_categories)) IS NOT TRUE
