-- uses: catalog_without_nan
SELECT * FROM catalog_without_nan
