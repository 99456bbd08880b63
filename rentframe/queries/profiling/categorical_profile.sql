-- uses: null_profile, profile_report, low_variance_flags
SELECT column_name, n_unique AS n_distinct, n_null, null_pct, n_true IS NOT NULL AS is_boolean_like,
       true_pct, false_pct, is_low_variance
FROM null_profile
JOIN profile_report USING (column_name, n_null)
LEFT JOIN low_variance_flags USING (column_name)
