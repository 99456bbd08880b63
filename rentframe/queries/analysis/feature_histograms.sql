-- uses: binned(feature_variants)
SELECT * FROM binned(feature_variants)
