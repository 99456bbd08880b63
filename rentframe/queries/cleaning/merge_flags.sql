-- uses: normalize_booleans
SELECT row_id, salondeusosmul OR salonfiestas AS "sum" FROM normalize_booleans
