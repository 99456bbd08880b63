-- uses: correlations(build_features)
SELECT *
FROM correlations(build_features)
WHERE NOT list_has_any([column_x, column_y], ['dormitorios', 'banos', 'ambientes', 'cocheras'])
