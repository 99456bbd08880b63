-- uses: profile_report, value_counts(dedup_rows), low_variance_flags
SELECT column_name, n_rows - n_null AS n_non_null, n_unique,
       CASE WHEN column_name NOT IN (
                SELECT column_name FROM value_counts(dedup_rows)
                WHERE if(is_numeric, number <> 0, value NOT IN ('0', '0.0'))
            ) THEN 'null_or_zero'
            WHEN n_unique = 1 THEN 'constant'
            WHEN 100 * (n_rows - n_null) < n_rows THEN 'mostly_null'
            WHEN is_low_variance THEN 'low_variance' END AS reason
FROM profile_report LEFT JOIN low_variance_flags USING (column_name)
