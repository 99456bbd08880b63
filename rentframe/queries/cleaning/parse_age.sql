-- uses: parsed(raw_ads)
SELECT row_id, age AS antiguedad FROM parsed(raw_ads)
