-- uses: raw_ads
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END AS "\0" FROM raw_ads
