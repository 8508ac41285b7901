-- uses: catalog_without_nan
SELECT * FROM catalog_without_nan ORDER BY track_row LIMIT 5
