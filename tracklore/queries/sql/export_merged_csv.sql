-- uses: merge_catalog
SELECT * FROM merge_catalog
