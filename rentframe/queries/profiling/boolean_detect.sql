-- uses: categorical_profile
SELECT column_name, is_boolean_like FROM categorical_profile
