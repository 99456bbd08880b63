-- uses: parsed(raw_ads)
SELECT * EXCLUDE (age, listed) FROM parsed(raw_ads)
