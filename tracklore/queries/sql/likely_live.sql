-- uses: catalog_without_nan
SELECT track_row, liveness, liveness > 0.8 AS likely_live FROM catalog_without_nan
