-- uses: raw_ads
SELECT row_id, nullif(stotalm2, 0) AS stotalm2, nullif(sconstrm2, 0) AS sconstrm2 FROM raw_ads
