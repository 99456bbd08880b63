-- uses: raw_ads
SELECT row_id, stotalm2, if(sconstrm2 > stotalm2, NULL, sconstrm2) AS sconstrm2 FROM raw_ads
