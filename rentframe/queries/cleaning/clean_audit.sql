-- uses: rule_violations
SELECT rule, column_name, count(row_id) AS n_affected
FROM (
    VALUES ('null_negatives', 'cocheras'), ('null_negatives', 'banos'), ('null_zero_surface', 'stotalm2'),
           ('null_zero_surface', 'sconstrm2'), ('null_zero_rooms', 'ambientes'),
           ('room_consistency', 'dormitorios'), ('surface_consistency', 'sconstrm2')
) rules(rule, column_name)
LEFT JOIN rule_violations USING (rule, column_name)
GROUP BY ALL
