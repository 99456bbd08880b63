-- uses: describe_clean, correlation_matrix, price_histograms, feature_histograms, density_curve
-- uses: feature_correlation, top_categories, flag_median_impact, category_median_impact, geo_points, geo_cells
SELECT 'describe_clean' AS report, count(*) AS n_rows FROM describe_clean
UNION ALL SELECT 'correlation_matrix', count(*) FROM correlation_matrix
UNION ALL SELECT 'price_histograms', count(*) FROM price_histograms
UNION ALL SELECT 'feature_histograms', count(*) FROM feature_histograms
UNION ALL SELECT 'density_curve', count(*) FROM density_curve
UNION ALL SELECT 'feature_correlation', count(*) FROM feature_correlation
UNION ALL SELECT 'top_categories', count(*) FROM top_categories
UNION ALL SELECT 'flag_median_impact', count(*) FROM flag_median_impact
UNION ALL SELECT 'category_median_impact', count(*) FROM category_median_impact
UNION ALL SELECT 'geo_points', count(*) FROM geo_points
UNION ALL SELECT 'geo_cells', count(*) FROM geo_cells
