-- uses: catalog_without_nan
SELECT * FROM catalog_without_nan WHERE COLUMNS(*) IS NOT NULL
