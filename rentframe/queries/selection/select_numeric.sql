-- uses: raw_ads
SELECT row_id, id_grid, stotalm2, sconstrm2, dormitorios, banos, ambientes, cocheras, pistajogging, lobby,
       localescomerciales, areaparrillas, longitude, latitude, year, precio_pesos_constantes
FROM raw_ads
